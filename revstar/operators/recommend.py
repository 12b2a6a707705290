"""Products that a reviewer is likely to review next, learned from who reviewed what.

The chance that a reviewer of product i also reviews product j is estimated as
``(shared(i, j) + PRIOR * popularity(j)) / (reviewers(i) + PRIOR)``: what the reviewers
of i did, drawn towards what everybody does where i has few of them. A reviewer's score for
j is the sum over the products that it has reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .analytics import co_reviewed

#: Weight of a product's general popularity, in reviewers.
PRIOR = 100
#: Related products that count for each product: those with the most shared reviewers.
RELATED = 50
#: Scores are added up as whole numbers of this unit, so that reruns give the same order.
UNIT = 1_000_000_000


def recommend(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` likeliest products (reviewerID, rank, asin) of every reviewer in ``reviews``.

    A reviewer's own products are left out. There are fewer than ``k`` only where fewer others exist.
    Related products and each reviewer's ``k`` most popular new ones are all that can
    come out on top, so no reviewer is compared with all products. Candidates carry their
    popularity with them and are dealt out by reviewer once, together with the reviewer's own products.
    """
    c, share = F.col, lambda part: F.floor(part.cast("double") * UNIT / (F.col("reviewers") + PRIOR))
    seen = stored(reviews.select("reviewerID", "asin").distinct(), "seen")
    busiest, everybody = seen.groupBy("reviewerID").count().agg(F.max("count"), F.count("count")).first()
    products = stored(seen.groupBy("asin").agg(F.count(F.lit(1)).alias("reviewers")), "products")
    popularity = products.select(c("asin").alias("other_asin"), c("reviewers").alias("popularity"))
    related = (co_reviewed(seen, RELATED).join(products, "asin").join(popularity, "other_asin")
               .select("asin", "other_asin", "popularity", share(c("shared_reviewers")).alias("score")))
    none = F.lit(0).cast("bigint")
    near = seen.join(related, "asin").select("reviewerID", c("other_asin").alias("asin"), "popularity", "score", none.alias("open"))
    popular = popular_unseen(seen, products, k, busiest or 0).select(
        "reviewerID", "asin", c("reviewers").alias("popularity"), none.alias("score"), none.alias("open"))
    # Only a reviewer's own products have an open share, which is above 0.
    own = seen.join(products, "asin").select(
        "reviewerID", "asin", c("reviewers").alias("popularity"), none.alias("score"), share(F.lit(PRIOR)).alias("open"))
    found = (near.unionByName(popular).unionByName(own).repartition("reviewerID").groupBy("reviewerID", "asin")
             .agg(F.sum("score").alias("score"), F.max("popularity").alias("popularity"), F.sum("open").alias("own"))
             .withColumn("open", F.sum("own").over(Window.partitionBy("reviewerID"))).filter("own = 0"))
    score = c("score") + c("open").cast("double") * c("popularity") / max(everybody, 1)
    best = Window.partitionBy("reviewerID").orderBy(F.desc("total"), "asin")
    return (found.select("reviewerID", "asin", score.alias("total"))
            .withColumn("rank", F.row_number().over(best).cast("bigint")).filter(c("rank") <= k)
            .select("reviewerID", "rank", "asin"))


def popular_unseen(seen: DataFrame, products: DataFrame, k: int, busiest: int) -> DataFrame:
    """Each reviewer's ``k`` most popular products (reviewerID, asin, reviewers) among those it hasn't reviewed.

    Popular products are numbered only as far as a reviewer of ``busiest`` products, the
    highest number there is, can need. Between two neighbouring numbers that a reviewer has seen lie unseen ones, and the first ``k`` of those are taken.
    """
    c = F.col
    order = [F.desc("reviewers"), c("asin")]
    popular = stored(products.orderBy(*order).limit(busiest + k)
                     .select("asin", "reviewers", F.row_number().over(Window.orderBy(*order)).alias("place")), "popular")
    end = seen.select("reviewerID").distinct().withColumn("place", F.lit(popular.count() + 1))
    by_place = Window.partitionBy("reviewerID").orderBy("place")
    gaps = (seen.join(popular, "asin").select("reviewerID", "place").unionByName(end)
            .select("reviewerID", "place", F.lag("place", 1, 0).over(by_place).alias("before"),
                    F.row_number().over(by_place).alias("nth"))
            .withColumn("wanted", k - (c("before") - (c("nth") - 1)))
            .filter((c("wanted") > 0) & (c("place") > c("before") + 1)))
    places = F.sequence(c("before") + 1, F.least(c("place") - 1, c("before") + c("wanted")))
    return gaps.select("reviewerID", F.explode(places).alias("place")).join(popular, "place").select("reviewerID", "asin", "reviewers")
