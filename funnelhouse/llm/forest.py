"""Train a random forest with MLlib and score it with plain SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.session import scratch_folder


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = 32,
    max_depth: int = 8,
) -> list[str]:
    """Fit a random forest on the numeric columns ``features`` and return one SQL expression per tree.

    Each expression evaluates to the fraction of positive labels in the row's leaf. The caller must limit the size
    of ``train_df``, which is sorted in a single partition to make training deterministic. With fewer than two
    classes the result is one constant tree: 0 if all labels are false, otherwise 1.
    """
    examples = train_df.select(*features, F.col(label).cast("double").alias("label"))
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return ["0D" if max_label == 0 else "1D"]

    sorted_examples = examples.coalesce(1).sortWithinPartitions(*examples.columns)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        sorted_examples
    )
    path = scratch_folder(train_df.sparkSession, "forest")
    RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=1
    ).fit(vectors).save(path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in train_df.sparkSession.read.parquet(
            f"{path}/data"
        ).collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
        condition = f"{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return [node_to_sql(tree_id, 0) for tree_id in range(n_trees)]


def with_forest_score(
    df: DataFrame, trees: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the mean of the per-tree scores."""
    scores = F.array(*map(F.expr, trees))
    return df.withColumn(
        output_column,
        F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score) / len(trees),
    )
