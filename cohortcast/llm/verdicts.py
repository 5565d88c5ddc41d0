"""Training data splits and decision thresholds for the classifiers used by the jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.quality import SIZE_EXPRESSIONS, QualityModel, fit_quality
from cohortcast.llm.tables import read_corpus_table
from cohortcast.llm.toxicity import ToxicityModel, fit_toxicity


@dataclass(frozen=True)
class HoldoutEvaluator:
    """Holds out one fold of the labels from training to evaluate the classifier."""

    n_folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.n_folds == self.held_out_fold
        )

    def training_tables(
        self, spark: SparkSession, tables_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the documents as they were when labelled, and the labels outside the holdout fold."""
        docs, labels = (
            read_corpus_table(spark, tables_dir, name)
            for name in ("documents", "labels")
        )
        return docs, labels.filter(~self.is_held_out())

    def says_yes(self, score_col: str) -> Column:
        return F.col(score_col) >= self.threshold

    def report(self, scored_df: DataFrame) -> DataFrame:
        predicted = self.says_yes("score").cast("int")
        return scored_df.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_EVALUATOR = HoldoutEvaluator(n_folds=4, held_out_fold=2, threshold=0.7)
TOXICITY_EVALUATOR = HoldoutEvaluator(n_folds=5, held_out_fold=0, threshold=0.5)


def train_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    return fit_quality(
        *QUALITY_EVALUATOR.training_tables(spark, tables_dir), metadata=SIZE_EXPRESSIONS
    )


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    return fit_toxicity(*TOXICITY_EVALUATOR.training_tables(spark, tables_dir))
