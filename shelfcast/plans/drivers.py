"""Which features a model's predictions depend on, by exchanging one feature's values among the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import regression as R
from shelfcast.operators import segmentation as SG
from shelfcast.operators.records import with_position
from shelfcast.plans.segmented import SegmentedModel


def feature_losses(model: SegmentedModel, rows: DataFrame, seed: int = 7) -> DataFrame:
    """R² of the model on labelled ``rows``, and what is lost of it without each feature.

    The rows are put into a random order, fixed by ``seed`` and their keys. The
    values of the first feature then move on by one place, those of the second
    by two, and so on, so each row gets a random other row's value through one
    join. The whole model scores the changed rows, which count in the segment
    that they had before. Returns ``segment`` (NULL for all rows), ``feature``,
    ``r2``, ``r2_shuffled``, ``loss`` and ``rank``, 1 for the largest loss.
    """
    spec = model.spec
    features = [c for c in spec.cleaned_columns if c != spec.item_id]
    reason, _ = model.category_failure()
    known = model.assign(model.features.transform(clean_records(rows, spec, keep=(spec.key,)).where(reason.isNull())))
    scored = model.predict(known, "_before", [spec.key, spec.item_id, *features, spec.label, SG.SEGMENT])
    placed = with_position(scored.withColumn("_draw", F.xxhash64(F.lit(seed), spec.key)).withColumnRenamed(SG.SEGMENT, "_own"), ["_draw"])
    n = placed.agg(F.max("pos")).first()[0] or 1

    each = F.explode(F.array(*[F.lit(i) for i in range(len(features))])).alias("_i")
    givers = placed.select(each, *[F.col(c).alias(f"_given_{c}") for c in features], "pos")
    givers = givers.withColumn("pos", F.pmod(F.col("pos") + F.col("_i"), F.lit(n)) + 1)
    # Only the exchanged value of each giver travels.
    givers = givers.withColumns({f"_given_{c}": F.when(F.col("_i") == i, F.col(f"_given_{c}")) for i, c in enumerate(features)})
    changed = placed.select("*", each).join(givers, ["_i", "pos"]).withColumns(
        {c: F.when(F.col("_i") == i, F.col(f"_given_{c}")).otherwise(F.col(c)) for i, c in enumerate(features)})
    inputs = changed.select("_i", "_own", spec.item_id, *features, spec.label)
    after = model.predict(model.assign(model.features.transform(inputs)), "_after", ["_i", "_own", spec.label])

    y, p = F.col(spec.label), F.col("_after")
    fit = R.r2_expr(F.count(F.lit(1)), F.sum((y - p) * (y - p)), F.var_pop(y) * F.count(F.lit(1)))
    shuffled = after.rollup("_i", "_own").agg(fit.alias("r2_shuffled")).where("_i is not null")
    before = R.r2_by_segment(placed, spec.label, "_before", "_own").select(F.col("_own").alias(SG.SEGMENT), "r2")  # a row for each segment
    named = shuffled.select(F.col("_own").cast("int").alias("_own"), F.get(F.array(*map(F.lit, features)), F.col("_i")).alias("feature"), "r2_shuffled")
    joined = named.join(F.broadcast(before), F.col("_own").eqNullSafe(F.col(SG.SEGMENT))).withColumn("loss", F.col("r2") - F.col("r2_shuffled"))
    by_loss = Window.partitionBy(SG.SEGMENT).orderBy(F.desc_nulls_last("loss"), "feature")
    return joined.select(SG.SEGMENT, "feature", "r2", "r2_shuffled", "loss", F.row_number().over(by_loss).alias("rank"))
