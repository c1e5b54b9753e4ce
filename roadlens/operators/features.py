"""Model inputs: feature selection, fill values, Season indicators, class weights.

Everything is fitted on the training split only and then frozen into a
``pyspark.ml`` pipeline.  Fill values, known categories and class weights are
written into a ``SQLTransformer`` as literals, so the whole fitted pipeline
saves and loads with standard ML persistence and scores any split the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import SEASON_NAMES

# Candidate model features; Season is the only categorical one.
CANDIDATE_FEATURES = ["Month", "DayOfWeek", "is_weekend", "Is_Holiday", "Season", "Temperature",
                      "Precipitation", "is_rainy", "AccidentCount_lag1", "AccidentCount_7d_ma"]
CATEGORICAL = "Season"
CLASS_LABEL = "HighSeverityFlag"
COUNT_LABEL = "AccidentCount"


def all_null_columns(train: DataFrame, candidates=CANDIDATE_FEATURES) -> list[str]:
    """Candidates with no non-null value among the training rows (one pass)."""
    present = [c for c in candidates if c in train.columns]
    counts = train.agg(*[F.count(F.col(c)).alias(c) for c in present]).first()
    return [c for c in present if counts[c] == 0]


@dataclass
class Prep:
    """Fitted preprocessing: kept features, fill values, known seasons."""
    numeric: list[str]
    categorical: list[str]
    numeric_fill: dict = field(default_factory=dict)
    text_fill: dict = field(default_factory=dict)
    known: dict = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.categorical for v in SEASON_NAMES] if self.categorical else []

    def feature_names(self) -> list[str]:
        return self.numeric + self.indicator_names()


def fit_prep(train: DataFrame, candidates=CANDIDATE_FEATURES) -> Prep:
    """Fit fill values on the training split.

    Numeric features get their exact median, text features their most
    frequent value (ties to the smallest).  Known categories are the distinct
    filled values seen in training.
    """
    dropped = all_null_columns(train, candidates)
    kept = [c for c in candidates if c in train.columns and c not in dropped]
    types = dict(train.dtypes)
    numeric = [c for c in kept if types[c] != "string"]
    categorical = [c for c in kept if types[c] == "string"]
    aggs = [F.percentile(F.col(c).cast("double"), 0.5).alias(f"m_{c}") for c in numeric]
    aggs += [F.mode(F.col(c), True).alias(f"t_{c}") for c in categorical]
    aggs += [F.collect_set(F.col(c)).alias(f"k_{c}") for c in categorical]
    row = train.agg(*aggs).first() if aggs else None
    prep = Prep(numeric=numeric, categorical=categorical, dropped=dropped)
    for c in numeric:
        prep.numeric_fill[c] = row[f"m_{c}"]
    for c in categorical:
        fill = row[f"t_{c}"]
        prep.text_fill[c] = fill
        seen = set(row[f"k_{c}"])
        if fill is not None:
            seen.add(fill)
        prep.known[c] = sorted(seen)
    return prep


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_statement(prep: Prep, extra: str = "") -> str:
    """SELECT that fills NULLs and adds one 0/1 indicator per season (known
    seasons only; an unseen value is 0 everywhere)."""
    parts = ["*"]
    for c in prep.numeric:
        fill = prep.numeric_fill[c]
        lit = "CAST(NULL AS DOUBLE)" if fill is None else f"CAST({float(fill)!r} AS DOUBLE)"
        parts.append(f"COALESCE(CAST(`{c}` AS DOUBLE), {lit}) AS `_f_{c}`")
    for c in prep.categorical:
        fill = prep.text_fill[c]
        filled = f"COALESCE(`{c}`, {_sql_text(fill)})" if fill is not None else f"`{c}`"
        for v in SEASON_NAMES:
            known = v in prep.known.get(c, [])
            parts.append(f"CASE WHEN {filled} = {_sql_text(v)} THEN 1 ELSE 0 END AS `{c}_{v}`"
                         if known else f"0 AS `{c}_{v}`")
    if extra:
        parts.append(extra)
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def prep_pipeline(prep: Prep, features: list[str] | None = None, weight_sql: str = "",
                  output_col: str = "features") -> Pipeline:
    """SQLTransformer (fills, indicators, weights) + VectorAssembler."""
    features = features if features is not None else prep.feature_names()
    inputs = [f"_f_{c}" if c in prep.numeric else c for c in features]
    return Pipeline(stages=[SQLTransformer(statement=fill_statement(prep, weight_sql)),
                            VectorAssembler(inputCols=inputs, outputCol=output_col, handleInvalid="keep")])


def class_weight_table(train: DataFrame, label_col: str = CLASS_LABEL) -> DataFrame:
    """Balanced weights: train rows / (classes present * rows of the class)."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the totals are taken over that tiny table.
    every = Window.partitionBy()
    return counts.select(label_col, F.col("rows").cast("bigint"),
                         (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"))


def class_weight_sql(weights: dict, label_col: str = CLASS_LABEL, name: str = "weight") -> str:
    cases = " ".join(f"WHEN `{label_col}` = {int(k)} THEN CAST({float(v)!r} AS DOUBLE)" for k, v in weights.items())
    return f"CASE {cases} ELSE CAST(1.0 AS DOUBLE) END AS `{name}`"
