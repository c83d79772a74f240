"""Boosted-tree classifiers, one per company: fitting, scoring and feature importances."""
