"""Native Spark column expressions, feature naming helpers and the numeric kernel for rolling windows."""
