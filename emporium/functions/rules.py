"""Readable benefit rules of coupons and promotion activities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY


def _amount(c: Column) -> Column:
    # Amounts print with exactly two decimals (8.50), counts as integers.
    return c.cast(MONEY).cast("string")


def _count(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def spend_save(condition_amount: Column, benefit_amount: Column) -> Column:
    """'满{condition}元减{benefit}元': spend the condition amount, save the benefit amount."""
    return F.concat(F.lit("满"), _amount(condition_amount), F.lit("元减"), _amount(benefit_amount), F.lit("元"))


def buy_n_discount(condition_num: Column, benefit_discount: Column) -> Column:
    """'满{n}件打{discount}折': buy n pieces, pay the discount rate."""
    return F.concat(F.lit("满"), _count(condition_num), F.lit("件打"), _amount(benefit_discount), F.lit("折"))


def cash_off(benefit_amount: Column) -> Column:
    """'减{benefit}元': flat cash off."""
    return F.concat(F.lit("减"), _amount(benefit_amount), F.lit("元"))


def flat_discount(benefit_discount: Column) -> Column:
    """'打{discount}折': flat discount rate."""
    return F.concat(F.lit("打"), _amount(benefit_discount), F.lit("折"))


def coupon_rule(coupon_type: Column, condition_amount: Column, condition_num: Column,
                benefit_amount: Column, benefit_discount: Column) -> Column:
    """Coupon types 3201 spend-and-save, 3202 buy-n-discount, 3203 cash voucher; others NULL."""
    return (F.when(coupon_type == "3201", spend_save(condition_amount, benefit_amount))
            .when(coupon_type == "3202", buy_n_discount(condition_num, benefit_discount))
            .when(coupon_type == "3203", cash_off(benefit_amount)))


def activity_rule(activity_type: Column, condition_amount: Column, condition_num: Column,
                  benefit_amount: Column, benefit_discount: Column) -> Column:
    """Activity types 3101 spend-and-save, 3102 buy-n-discount, 3103 flat discount; others NULL."""
    return (F.when(activity_type == "3101", spend_save(condition_amount, benefit_amount))
            .when(activity_type == "3102", buy_n_discount(condition_num, benefit_discount))
            .when(activity_type == "3103", flat_discount(benefit_discount)))
