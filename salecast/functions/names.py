"""Feature names and their sanitized column names.

A feature is either a plain name (``avg_price``) or a name followed by a colon and a verbatim product or company
(``share:soy``). The verbatim text distinguishes companies that differ only in case, but is not a safe column name.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence

SHARE_PREFIX = "share:"
VOLUME_FEATURES = (
    "total_amount",
    "avg_price",
    "n_products",
    "n_trades",
    "weekday",
    "month",
    "quarter",
)
ROUTE_FEATURES = ("n_origin_states", "avg_spread", "n_routes", "avg_amount")
COMPANY_FEATURES = (
    "amount",
    "sold_prev",
    "since_sale",
    "sale_freq_7",
    "avg_amount_7",
    "dominant",
)
ROLLING_FEATURES = ("avg_mean_30", "avg_std_30", "avg_trend", "avg_days_to_last")


def feature_names(
    products: Sequence[str],
    companies: Sequence[str],
    rolling_features: Sequence[str] = ROLLING_FEATURES,
) -> list[str]:
    """Return all 15 + P + 6C feature names for P products and C companies, in training order."""
    return [
        *VOLUME_FEATURES,
        *(SHARE_PREFIX + product for product in products),
        *ROUTE_FEATURES,
        *(f"{name}:{company}" for company in companies for name in COMPANY_FEATURES),
        *rolling_features,
    ]


def companies_from_features(features: Sequence[str]) -> set[str]:
    """Return the companies referenced by the given feature names."""
    parts = (feature.partition(":") for feature in features)
    return {
        entity
        for prefix, separator, entity in parts
        if separator and prefix in COMPANY_FEATURES
    }


def column_names(features: Sequence[str]) -> list[str]:
    """Return a unique lowercase ASCII identifier per feature: ``amount:Grãos S.A.`` becomes ``amount__graos_s_a``.

    On a collision the later name gets a numeric suffix (``__2``). The suffix cannot clash with another name, because
    consecutive punctuation in a product or company name collapses to a single underscore.
    """
    name_counts: Counter[str] = Counter()
    names = []
    for feature in features:
        prefix, separator, entity = feature.partition(":")
        name = f"{prefix}__{_to_identifier(entity)}" if separator else prefix
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}__{name_counts[name]}")
    return names


def _to_identifier(text: str) -> str:
    ascii_text = (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_text)) or "unnamed"
