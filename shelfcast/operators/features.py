"""Feature stages: vocabulary, imputation, scaling, one-hot encoding, assembly.

The stages are stock MLlib estimators joined in one :class:`Pipeline`, so a
fitted feature model saves and loads as one ``PipelineModel`` and runs the
same way on batch and streaming DataFrames. Stage order matters for fitting:
the imputer and scaler come first so their statistics cover every fitting
row, and the indexer (which drops rows with a NULL or unseen category) runs
after them.

Vector layout, in order: the imputed size ordinal (1 slot), one block per
categorical as wide as its vocabulary, then the scaled continuous columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.spec import RETAIL, RecordSpec

IDX = "_idx"
IMP = "_imp"
OHE = "_ohe"
NUMERIC = "_numeric"
SCALED = "_scaled"
FEATURES = "features"


def feature_pipeline(spec: RecordSpec = RETAIL) -> Pipeline:
    """The unfitted feature pipeline for cleaned records."""
    cats = list(spec.categorical)
    imputer = Imputer(strategy="mean", inputCols=list(spec.imputed),
                      outputCols=[c + IMP for c in spec.imputed])
    numeric = VectorAssembler(inputCols=[c + IMP for c in spec.scaled], outputCol=NUMERIC)
    scaler = StandardScaler(withMean=True, withStd=True, inputCol=NUMERIC, outputCol=SCALED)
    indexer = StringIndexer(inputCols=cats, outputCols=[c + IDX for c in cats],
                            stringOrderType="frequencyDesc", handleInvalid="skip")
    encoder = OneHotEncoder(inputCols=[c + IDX for c in cats], outputCols=[c + OHE for c in cats],
                            dropLast=False)
    assembler = VectorAssembler(
        inputCols=[spec.ordinal_feature + IMP] + [c + OHE for c in cats] + [SCALED], outputCol=FEATURES)
    return Pipeline(stages=[imputer, numeric, scaler, indexer, encoder, assembler])


def fit_features(fitting_rows: DataFrame, spec: RecordSpec = RETAIL) -> PipelineModel:
    """Fit vocabulary, means and scaling statistics on cleaned fitting rows."""
    return feature_pipeline(spec).fit(fitting_rows)


def vocabulary(model: PipelineModel, spec: RecordSpec = RETAIL) -> dict[str, list[str]]:
    """Categories of each categorical column, in index order."""
    indexer = model.stages[3]
    return dict(zip(spec.categorical, indexer.labelsArray))


def imputed_means(model: PipelineModel, spec: RecordSpec = RETAIL) -> dict[str, float]:
    """Fitted mean of each imputed column (before integer truncation)."""
    row = model.stages[0].surrogateDF.collect()[0]
    return {c: row[c] for c in spec.imputed}


def with_feature_array(df: DataFrame) -> DataFrame:
    """Replace the ML vector column with an array of doubles."""
    return df.withColumn(FEATURES, vector_to_array(F.col(FEATURES)))


def category_index_table(fitting_rows: DataFrame, spec: RecordSpec = RETAIL) -> DataFrame:
    """The vocabulary as a table: (column_name, category, frequency, index).

    The same ordering rule as the indexer: most frequent first, equal
    frequencies by category. Each window partition holds one column's
    distinct categories only.
    """
    stacked = ", ".join(f"'{c}', `{c}`" for c in spec.categorical)
    pairs = fitting_rows.selectExpr(f"stack({len(spec.categorical)}, {stacked}) as (column_name, category)")
    counts = (pairs.where(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def first_category_failure(vocab: dict[str, list[str]], spec: RecordSpec = RETAIL) -> tuple[Column, Column]:
    """(reason, failed_column) for the first NULL or unseen categorical, else NULLs."""
    reason, column = None, None
    for c in spec.categorical:
        for cond, why in ((F.col(c).isNull(), "null category"),
                          (~F.col(c).isin(*vocab[c]), "unseen category")):
            reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
            column = F.when(cond, F.lit(c)) if column is None else column.when(cond, F.lit(c))
    return reason, column
