"""Risk models that predict the probability of order line returns and late deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    weekday,
)

from tillhouse.concurrency import map_concurrently
from tillhouse.entities import PRODUCTS, PROMOTIONS
from tillhouse.entities.transactions import RESOLVED_STATUSES
from tillhouse.functions.amounts import coalesce_zero
from tillhouse.operators.joins import join_skewed
from tillhouse.plans.mart import Mart
from tillhouse.scratch import materialize
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse

# Smoothing pseudo-count: a group's observed rate outweighs the base rate above this many rows.
_PRIOR_ROWS = 20
_FOLDS = 5
_RIDGE_ROWS = 5.0
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression that uses the smoothed log odds of the primary group as its offset.

    High-cardinality groups such as products cannot have one coefficient each, so they are target
    encoded using historical rates stored in tables of any size. L2 regularization shrinks the
    coefficients toward zero, so with little data the model falls back to those rates.

    Attributes:
        name: Prefix for the model's table names.
        row_id: Name of the row ID column.
        label: Name of the boolean label column.
        groups: ID columns to target encode. The first is the primary group.
        measures: Numeric feature columns, which must be non-null and roughly unit scale.
    """

    name: str
    row_id: str
    label: str
    groups: tuple[str, ...]
    measures: tuple[str, ...]

    def fit(self, txn: Transaction, train_df: DataFrame) -> None:
        """Fit on ``train_df`` and overwrite the stored model."""
        n_rows, n_positive = train_df.agg(count("*"), count_if(self.label)).first()
        base_rate = (n_positive + 0.5) / (n_rows + 1)
        folds_df = train_df.withColumn("fold", pmod(F.hash(self.row_id), lit(_FOLDS)))
        map_concurrently(
            txn.spark, partial(self._store_rates, txn, folds_df), self.groups
        )

        weights = {"base_rate": base_rate}
        # With only one class the intercept diverges, so skip the regression and use only the rates.
        if 0 < n_positive < n_rows:
            encoded = self._with_group_odds(
                txn, folds_df, base_rate, own_fold=col("fold")
            )
            weights |= self._regress(encoded, n_rows * base_rate * (1 - base_rate))
        records = [{"term": term, "weight": weight} for term, weight in weights.items()]
        weights_df = create_small_dataframe(
            txn.spark, records, "term string, weight double"
        )
        txn.replace(self._weights_table, weights_df)

    def score(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Add the stored model's ``probability``, strictly between 0 and 1. No label is needed."""
        weights = dict(snapshot.read(self._weights_table).collect())
        log_odds = col("offset") + weights.get("intercept", 0.0)
        for name in self._features:
            log_odds += col(name) * weights.get(name, 0.0)
        clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        encoded = self._with_group_odds(snapshot, df, weights["base_rate"])
        return encoded.select(
            *df.columns, (1 / (1 + exp(-clipped))).alias("probability")
        )

    def fit_and_score(
        self, df: DataFrame, is_training: Column, warehouse: Warehouse
    ) -> DataFrame:
        """Fit on the training rows, publish the model, and score all other rows with it."""
        df = materialize(df)
        with warehouse.transaction() as txn:
            self.fit(txn, df.filter(is_training))
        return self.score(warehouse.snapshot(), df.filter(~is_training))

    @property
    def _weights_table(self) -> str:
        return f"{self.name}_weights"

    @property
    def _features(self) -> list[str]:
        return [*(f"{group}_odds" for group in self.groups), *self.measures]

    def _store_rates(self, txn: Transaction, folds_df: DataFrame, group: str) -> None:
        folds = [col("fold") == fold for fold in range(_FOLDS)]
        counts = struct(
            count("*").alias("rows"),
            count_if(self.label).alias("events"),
            array(*map(count_if, folds)).alias("rows_by_fold"),
            array(*(count_if(f & col(self.label)) for f in folds)).alias(
                "events_by_fold"
            ),
        )
        txn.replace(
            f"{self.name}_by_{group}",
            folds_df.groupBy(group).agg(counts.alias("history")),
        )

    def _with_group_odds(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        base_rate: float,
        own_fold: Column | None = None,
    ) -> DataFrame:
        """Add each group's log odds relative to the base rate, and the primary's as ``offset``.

        Training rows use out-of-fold rates, excluding ``own_fold``, to prevent target leakage.
        """

        def get_count(field: str) -> Column:
            total = col(f"history.{field}")
            if own_fold is not None:
                total -= col(f"history.{field}_by_fold")[own_fold]
            return coalesce_zero(total)

        rate = (get_count("events") + _PRIOR_ROWS * base_rate) / (
            get_count("rows") + _PRIOR_ROWS
        )
        base_log_odds = _log_odds(lit(base_rate))
        for group in self.groups:
            df = join_skewed(
                df, snapshot.read(f"{self.name}_by_{group}"), group, "left"
            )
            df = df.withColumn(f"{group}_odds", _log_odds(rate) - base_log_odds).drop(
                "history"
            )
        return df.withColumn("offset", col(self._features[0]) + base_log_odds)

    def _regress(
        self, encoded: DataFrame, effective_rows: float
    ) -> Mapping[str, float]:
        train_df = encoded.select(
            col(self.label).cast("double").alias("label"),
            "offset",
            array_to_vector(array(*self._features).cast("array<double>")).alias(
                "features"
            ),
        ).persist()
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="offset",
            regParam=_RIDGE_ROWS / effective_rows,
            tol=1e-3,
        )
        try:
            model = regression.fit(train_df)
        finally:
            train_df.unpersist()
        coefficients = zip(
            self._features, model.coefficients.toArray().tolist(), strict=True
        )
        return {"intercept": model.intercept, **dict(coefficients)}


RETURN_RISK = RiskModel(
    name="return_risk",
    row_id="order_item_id",
    label="is_returned",
    groups=("product_id", "category_id"),
    measures=("discount_depth", "log_units"),
)
LATE_SHIPMENT_RISK = RiskModel(
    name="late_shipment_risk",
    row_id="order_id",
    label="is_late",
    groups=("store_id",),
    measures=("is_weekend", *(f"in_month_{month}" for month in range(1, 13))),
)


def score_return_risk(mart: Mart, cutoff: date, warehouse: Warehouse) -> DataFrame:
    """Train the return risk model on order lines sold before ``cutoff`` and score the rest."""
    lines = mart.resolve(mart.sold_lines(), PRODUCTS, "category_id", how="left")
    features = mart.resolve(lines, PROMOTIONS, "discount", how="left").select(
        "order_item_id",
        "order_date",
        "is_returned",
        "product_id",
        "category_id",
        (coalesce_zero("discount") / 25).alias("discount_depth"),
        log("qty").alias("log_units"),
    )
    scored = RETURN_RISK.fit_and_score(features, col("order_date") < cutoff, warehouse)
    return scored.selectExpr(
        "order_item_id", "is_returned", "probability AS return_probability"
    )


def score_late_shipments(mart: Mart, cutoff: date, warehouse: Warehouse) -> DataFrame:
    """Train on delivered orders placed before ``cutoff`` and score the rest for late delivery."""
    order_date = col("order_date")
    status = col("shipment_status")
    features = mart.orders().select(
        "order_id",
        order_date,
        status,
        (status == "LATE").alias("is_late"),
        "store_id",
        (weekday(order_date) >= 5).cast("int").alias("is_weekend"),
        *(
            (F.month(order_date) == m).cast("int").alias(f"in_month_{m}")
            for m in range(1, 13)
        ),
    )
    is_training = (order_date < cutoff) & status.isin(*RESOLVED_STATUSES)
    scored = LATE_SHIPMENT_RISK.fit_and_score(features, is_training, warehouse)
    return scored.selectExpr(
        "order_id", "shipment_status", "probability AS late_probability"
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
