"""Predict the expected freight per invoice and flag overcharges.

Freight = a fee per delivery + the vendor's factor * (a rate per dollar + a rate per unit). Errors
grow with the size of the invoice, so they are measured relative to the expected freight.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile_approx

from marginwise.functions.arithmetic import all_not_null
from marginwise.operators.joins import lookup_join
from marginwise.schemas import ORDER_KEY
from marginwise.session import materialize

# Relative errors beyond this are progressively downweighted so past overcharges don't bias the fit.
_OUTLIER_ERROR_THRESHOLD = 0.5
_REWEIGHTING_PASSES = 3
# Shrinkage strength: the weight at which a vendor's own data counts as much as the global tariff.
_FACTOR_PRIOR_WEIGHT = 0.2
_ONE_CENT = 0.01


class Tariff(NamedTuple):
    """The baseline delivery fee and freight rates across all vendors."""

    fee: float
    per_dollar: float
    per_unit: float

    def by_size(self) -> Column:
        return self.per_dollar * col("dollars") + self.per_unit * col("quantity")

    def weight(self) -> Column:
        """Return an invoice's robust regression weight under this tariff."""
        expected = greatest(self.fee + self.by_size(), lit(_ONE_CENT))
        error = (col("freight") / expected - 1) / _OUTLIER_ERROR_THRESHOLD
        return 1 / (expected * expected * (1 + error * error))


@dataclass(frozen=True)
class FreightModel:
    """The global tariff and one row per known vendor with its rate multiplier, ``factor``."""

    tariff: Tariff
    vendors: DataFrame

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add ``expected_freight`` to rows with a vendor number, dollars and a quantity."""
        expected = (
            self.tariff.fee + coalesce("factor", lit(1.0)) * self.tariff.by_size()
        )
        return lookup_join(invoices, self.vendors, ["vendor_number"]).select(
            *invoices.columns, expected.alias("expected_freight")
        )


def fit_freight(vendor_invoice: DataFrame) -> FreightModel | None:
    """Fit the model on invoices with billed goods and known freight, or return None if none exist."""
    amounts = [col(name).cast("double") for name in ("dollars", "quantity", "freight")]
    invoices = materialize(
        _filter_valid_invoices(vendor_invoice).select("vendor_number", *amounts)
    )
    (median_rate,) = invoices.agg(
        percentile_approx(col("freight") / col("dollars"), 0.5)
    ).first()
    if median_rate is None:
        return None

    tariff = Tariff(0.0, median_rate, 0.0)
    for _ in range(_REWEIGHTING_PASSES):
        tariff = _fit_weighted_tariff(invoices, tariff.weight())

    variable_cost = tariff.by_size()
    weight = tariff.weight()
    numerator = (
        F.sum(weight * variable_cost * (col("freight") - tariff.fee))
        + _FACTOR_PRIOR_WEIGHT
    )
    factor = numerator / (
        F.sum(weight * variable_cost * variable_cost) + _FACTOR_PRIOR_WEIGHT
    )
    vendors = invoices.groupBy("vendor_number").agg(
        greatest(factor, lit(0.0)).alias("factor")
    )
    return FreightModel(tariff, vendors)


def flag_overcharges(
    vendor_invoice: DataFrame, test_start: date, max_ratio: float = 3.0
) -> DataFrame:
    """Train on invoices before ``test_start``; flag the rest above ``max_ratio`` times expected."""
    test_invoices = _filter_valid_invoices(
        vendor_invoice.filter(col("invoice_date") >= test_start)
    ).select(*ORDER_KEY, "invoice_date", "quantity", "dollars", "freight")
    model = fit_freight(vendor_invoice.filter(col("invoice_date") < test_start))
    if model is None:
        predictions = test_invoices.withColumn(
            "expected_freight", lit(None).cast("double")
        )
    else:
        predictions = model.predict(test_invoices)
    is_overcharged = col("freight") > max_ratio * col("expected_freight")
    return predictions.withColumn("overcharged", coalesce(is_overcharged, lit(False)))


def _filter_valid_invoices(vendor_invoice: DataFrame) -> DataFrame:
    return vendor_invoice.filter(
        all_not_null("vendor_number")
        & (col("dollars") > 0)
        & (col("quantity") > 0)
        & (col("freight") >= 0)
    )


def _fit_weighted_tariff(invoices: DataFrame, weight: Column) -> Tariff:
    """Fit weighted least squares in one aggregation, dropping terms with negative coefficients."""
    terms = [lit(1.0), col("dollars"), col("quantity")]
    products = [
        F.sum(col("weight") * a * b) for a in terms for b in (*terms, col("freight"))
    ]
    equations = np.reshape(
        invoices.withColumn("weight", weight).agg(*products).first(), (3, 4)
    )
    active = np.ones(3, dtype=bool)
    while True:
        coefficients = np.zeros(3)
        coefficients[active] = (
            np.linalg.pinv(equations[active, :3][:, active]) @ equations[active, 3]
        )
        if coefficients.min() >= 0:
            return Tariff(*coefficients.tolist())
        active[coefficients.argmin()] = False
