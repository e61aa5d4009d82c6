"""Language identification of post text with Spark ML.

Features are hashed words and word pairs of the lower-cased text (mentions
and links removed): each language draws on its own vocabulary. The model is
multinomial Naive Bayes, trained by one aggregation per label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

NUM_FEATURES = 1 << 16

# Removes links and @mentions, which carry no language signal.
_CLEAN_TEXT = (
    "SELECT *, lower(regexp_replace(regexp_replace(text, 'https?://\\\\S+', ' '), '@\\\\w+', ' ')) AS clean_text "
    "FROM __THIS__"
)


def language_pipeline(label: str = "label_lang") -> Pipeline:
    stages = [
        SQLTransformer(statement=_CLEAN_TEXT),
        RegexTokenizer(inputCol="clean_text", outputCol="words", pattern="[^\\p{L}\\p{N}_]+", toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="f1", numFeatures=NUM_FEATURES),
        HashingTF(inputCol="pairs", outputCol="f2", numFeatures=NUM_FEATURES),
        VectorAssembler(inputCols=["f1", "f2"], outputCol="features"),
        StringIndexer(inputCol=label, outputCol="label", handleInvalid="error"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ]
    return Pipeline(stages=stages)


def train(rows: DataFrame, label: str = "label_lang") -> PipelineModel:
    return language_pipeline(label).fit(rows)


def predict(model: PipelineModel, rows: DataFrame, output: str = "predicted_lang") -> DataFrame:
    """Rows of ``rows`` with the predicted language name in ``output``."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol=output, labels=indexer.labels)
    return back.transform(scored)
