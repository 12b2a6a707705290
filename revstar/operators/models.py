"""Text models with Spark ML: hashed TF-IDF features, logistic regression.

Feature hashing keeps the model size fixed however many distinct words the
reviews hold, and training is Spark ML's distributed optimiser, so neither
the data nor a vocabulary ever gathers on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed feature space: review texts are long and varied; product titles,
# descriptions and brands are short, and the category model has one weight
# vector per category, so it uses a smaller space.
HASH_FEATURES = 1 << 18
CATEGORY_HASH_FEATURES = 1 << 16


def _text(*cols: str) -> Column:
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def _features(input_col: str = "text", num_features: int = HASH_FEATURES) -> list:
    return [RegexTokenizer(inputCol=input_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+",
                           toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2)]


def median_class(probability: Column) -> Column:
    """1-based index of the class where cumulative probability reaches 0.5:
    the prediction that minimises expected absolute error on ordered labels."""
    p = vector_to_array(probability)
    cumulative = F.transform(p, lambda _, i: F.aggregate(F.slice(p, 1, i + 1), F.lit(0.0),
                                                         lambda acc, x: acc + x))
    return F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True)


def rating_model(train: DataFrame, reg: float = 0.02, iterations: int = 60):
    """Fit rating (1..5) from review text and headline."""
    data = train.select(_text("reviewText", "summary").alias("text"),
                        (F.col("overall") - 1).cast("double").alias("label"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, maxIter=iterations)
    return Pipeline(stages=[*_features(), lr]).fit(data)


def predict_ratings(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.select("row_index", _text("reviewText", "summary").alias("text")))
    return scored.select("row_index", median_class(F.col("probability")).cast("bigint")
                         .alias("predicted_rating"))


def category_model(train: DataFrame, reg: float = 0.01, iterations: int = 30):
    """Fit top category from title, description and brand."""
    data = train.select(_text("title", "description", "brand").alias("text"), "category")
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, maxIter=iterations)
    return Pipeline(stages=[indexer, *_features(num_features=CATEGORY_HASH_FEATURES), lr]).fit(data)


def predict_categories(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(rows.select("asin", "title", "brand",
                                         _text("title", "description", "brand").alias("text"),
                                         F.lit(labels[0]).alias("category")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_label.transform(scored).select(
        "asin", "title", "brand", "predicted_category",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def confident_categories(known: DataFrame, unknown: DataFrame, precision: float = 0.93, holdout: int = 5) -> DataFrame:
    """Category suggestions that are right as often as ``precision`` asks, going by products held out.

    A fifth of the known products is held out, dealt by a hash of the asin. The lowest
    confidence from which on the suggestions for them reach the precision becomes the least
    one for ``unknown``; if none does, nothing is suggested. Confidences are counted in
    a hundred steps, so the driver sees at most a hundred rows.
    """
    held = F.pmod(F.xxhash64("asin"), F.lit(holdout)) == 0
    model = category_model(known.filter(~held))
    scored = predict_categories(model, known.filter(held)).join(known.select("asin", "category"), "asin")
    steps = (scored.groupBy(F.floor(F.col("confidence") * 100).alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("category") == F.col("predicted_category"), 1)).alias("hits"))
             .orderBy(F.desc("step")).collect())
    least, n, hits = 101, 0, 0
    for row in steps:
        n, hits = n + row["n"], hits + row["hits"]
        if hits >= precision * n:
            least = row["step"]
    return predict_categories(model, unknown).filter(F.floor(F.col("confidence") * 100) >= least)
