"""Platform fee and payout rules. All calculations use exact decimal arithmetic; callers round once, at the end."""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from tiffinhouse.catalog.table import AMOUNT_TYPE

EXACT_PRICE_TYPE = "decimal(36,24)"


class PayoutTier(NamedTuple):
    """A courier payout tier: deliveries rated under `below` earn `percent` of the order total, at least `minimum`."""

    below: Decimal | None
    percent: int
    minimum: int


# Platform commission rate, courier share of tips, and courier payout tiers.
PLATFORM_SHARE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")
TIERS = (
    PayoutTier(Decimal("4"), 5, 100),
    PayoutTier(Decimal("4.5"), 7, 150),
    PayoutTier(Decimal("4.9"), 8, 175),
    PayoutTier(None, 10, 200),
)


def round_to_cents(amount: str) -> str:
    """Round an exact amount half away from zero to two decimal places; return null on overflow."""
    return f"try_cast({amount} AS {AMOUNT_TYPE})"


def line_total(exact_price: str, quantity: str) -> str:
    """Multiply an unrounded `EXACT_PRICE_TYPE` unit price by a quantity and round once; return null on overflow.

    Spark would round a product of this precision early, so the whole cents and the remainder are multiplied separately.
    """
    rounded_price = round_to_cents(exact_price)
    remainder = f"CAST({exact_price} - {rounded_price} AS decimal(24,24))"
    return round_to_cents(
        f"try_cast({rounded_price} * {quantity} AS decimal(15,2)) + {remainder} * {quantity}"
    )


def platform_fee(total: str) -> str:
    """Calculate the platform's commission on a sales total."""
    return f"({total} * {PLATFORM_SHARE})"


def restaurant_reward(total: str, bonus_payment: str) -> str:
    """Calculate the restaurant payout: the total less bonus payments and the unrounded platform fee."""
    return f"({total} - {bonus_payment} - {platform_fee(total)})"


def case_by_tier(
    rating: str, value_fn: Callable[[PayoutTier], object], count: str = "1"
) -> str:
    """Build a CASE expression that selects `value_fn(tier)` for the tier containing `rating / count`.

    The tier bounds are multiplied by `count` to avoid division. A null rating returns null.
    """
    *bounded_tiers, top_tier = TIERS
    branches = " ".join(
        f"WHEN {rating} < {tier.below} * {count} THEN {value_fn(tier)}"
        for tier in bounded_tiers
    )
    return f"CASE {branches} WHEN {rating} IS NOT NULL THEN {value_fn(top_tier)} END"


def tier_share(tier: PayoutTier, order_total: str) -> str:
    """Apply the tier's percentage to an order total."""
    return f"({order_total} * {Decimal(tier.percent).scaleb(-2)})"


def tier_pay(tier: PayoutTier, order_total: str) -> str:
    """Calculate the delivery payout for a tier. Uses `IF` to propagate a null total, which `greatest` would skip."""
    share = tier_share(tier, order_total)
    return f"IF({share} < {tier.minimum}, {tier.minimum}, {share})"


def order_pay(rating: str, order_total: str) -> str:
    """Calculate the payout for a delivery based on its own rating."""
    return case_by_tier(rating, lambda tier: tier_pay(tier, order_total))


def tip_pay(tips: str) -> str:
    """Calculate the courier's share of tips."""
    return f"({tips} * {TIP_SHARE})"
