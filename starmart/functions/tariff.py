"""The vote tariff of the competition and the category labels.

The first matching rule sets a vote's cost.  Year ranges are inclusive.  A
vote no rule covers (an unlisted mode or year) has no price: NULL, not zero.
"""

from __future__ import annotations

from pyspark.sql import Column

from starmart.functions.columns import Rule, decode, first_match, lenient_equals

# Vote category codes and their labels; any other code has no label.
CATEGORY_LABELS = {1: "audience", 2: "experts jury"}

# The price list, in the order the rules are tried:
#   jury votes (category 2) are free;
#   2013-2015: Facebook or Instagram 0.20, TV or Phone 0.50;
#   2016-2022: Facebook or Instagram 0.50, TV or Phone 1.00.
TARIFF = (
    Rule("0.00", equals={"vote_category": 2}),
    Rule("0.20", between={"edition_year": (2013, 2015)}, any_of={"vote_mode": ("Facebook", "Instagram")}),
    Rule("0.50", between={"edition_year": (2013, 2015)}, any_of={"vote_mode": ("TV", "Phone")}),
    Rule("0.50", between={"edition_year": (2016, 2022)}, any_of={"vote_mode": ("Facebook", "Instagram")}),
    Rule("1.00", between={"edition_year": (2016, 2022)}, any_of={"vote_mode": ("TV", "Phone")}),
)

COST_TYPE = "decimal(4,2)"


def category_label(column: Column | str = "vote_category") -> Column:
    """'audience' for 1, 'experts jury' for 2, NULL otherwise."""
    return decode(column, CATEGORY_LABELS)


def vote_cost(lenient_modes: bool = False) -> Column:
    """The tariff price of a row with ``edition_year``, ``vote_category`` and
    ``vote_mode`` columns, as ``decimal(4,2)``.

    Modes compare exactly by default.  With ``lenient_modes`` they compare the
    way a default server collation would: ignoring case, accents and
    trailing spaces.
    """
    match = {"vote_mode": lenient_equals} if lenient_modes else None
    return first_match(TARIFF, None, data_type=COST_TYPE, match=match)
