"""Column expressions shared by the operators (all JVM-side built-ins)."""

from basketry.functions.text import (
    parse_int_tokens,
    strip_controls,
    token_count,
    well_formed,
)
from basketry.functions.formats import (
    display_itemset,
    display_rule,
    double_text,
    export_rule,
    join_items,
)

__all__ = [
    "parse_int_tokens",
    "strip_controls",
    "token_count",
    "well_formed",
    "display_itemset",
    "display_rule",
    "double_text",
    "export_rule",
    "join_items",
]
