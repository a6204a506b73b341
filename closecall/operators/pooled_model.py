"""A single MLlib model trained on the pooled data of all symbols."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from closecall.session import repartition_by_size
from closecall.settings import QUICK_MODEL, ModelSpec

# MLlib caches each partition at about 10x its on-disk size and scans it for every level of every tree.
_PARTITIONS_PER_TASK = 8


def fit_gbt(
    train: DataFrame, spec: ModelSpec = QUICK_MODEL, seed: int = 0
) -> PipelineModel:
    """Fit the GBT pipeline defined by ``spec`` on all of ``train``. Its first stage holds the input columns."""
    assembler = VectorAssembler(inputCols=list(spec.inputs), outputCol="features")
    regressor = GBTRegressor(
        labelCol=spec.label,
        lossType="squared",
        maxIter=spec.n_trees,
        maxDepth=spec.max_depth,
        maxBins=spec.max_bins,
        stepSize=spec.step_size,
        seed=seed,
    )
    repartitioned = repartition_by_size(
        train,
        *(f"`{name}`" for name in train.columns),
        portions_per_task=_PARTITIONS_PER_TASK,
    )
    # Bins are computed from a positional sample, so sort to make them independent of shuffle fetch order.
    input_df = (
        train
        if repartitioned is train
        else repartitioned.sortWithinPartitions(*spec.inputs, spec.label)
    )
    return Pipeline(stages=[assembler, regressor]).fit(input_df)
