"""Course recommendations by matrix factorisation of learner enrolments."""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.cones import find_top_matches
from coursegauge.operators.keyed import top_per_key
from coursegauge.operators.ordering import with_rank
from coursegauge.sources.storage import stage


class Recommender(NamedTuple):
    """An implicit-feedback ALS model (Hu, Koren and Volinsky, 2008), stored as two DataFrames of latent ``factors``.

    A course's score for a learner is the dot product of their factors.
    """

    learners: DataFrame
    courses: DataFrame

    @classmethod
    def learn(
        cls,
        enrolments: DataFrame,
        factors: int = 16,
        iterations: int = 8,
        seed: int = 42,
    ) -> "Recommender":
        """Fit the model to distinct ``(user_id, course_id)`` rows."""
        if enrolments.isEmpty():
            return cls(
                *(
                    enrolments.selectExpr(key, "array(0F) AS factors")
                    for key in ("user_id", "course_id")
                )
            )
        # MLlib supports only 32-bit IDs, so map learners and courses to consecutive integers.
        learner_index, course_index = (
            stage(
                with_rank(enrolments.select(key).distinct(), [key]).selectExpr(
                    key, "int(rank) AS id"
                )
            )
            for key in ("user_id", "course_id")
        )
        interactions = join_skewed(
            enrolments, learner_index.toDF("user_id", "user"), "user_id"
        )
        interactions = join_skewed(
            interactions, course_index.toDF("course_id", "item"), "course_id"
        ).withColumn("rating", F.lit(1.0))
        als = ALS(
            rank=factors,
            maxIter=iterations,
            implicitPrefs=True,
            alpha=10.0,
            regParam=0.3,
            seed=seed,
        )
        model = als.setNumBlocks(
            settings.shuffle_partitions(enrolments.sparkSession)
        ).fit(interactions)
        return cls(
            learner_index.join(model.userFactors, "id").select(
                "user_id", F.col("features").alias("factors")
            ),
            course_index.join(model.itemFactors, "id").select(
                "course_id", F.col("features").alias("factors")
            ),
        )

    def recommend(self, enrolments: DataFrame, top_k: int) -> DataFrame:
        """Return ``(user_id, rank, course_id, score)`` for the exact ``top_k`` courses each learner has not taken.

        Ties go to the lower course ID. Courses whose factor vectors have too small a norm, or too wide an angle
        to the learner's, to reach the top k are pruned without being scored; see :func:`find_top_matches`.
        """
        learner_vectors = self.learners.selectExpr("user_id AS id", "factors AS vector")
        course_vectors = self.courses.selectExpr("course_id AS id", "factors AS vector")
        matches = find_top_matches(
            learner_vectors,
            course_vectors,
            enrolments.selectExpr("user_id AS query", "course_id AS item"),
            top_k,
        )
        top_matches = top_per_key(
            matches.dropna(subset="item"), ["query"], [F.desc("score"), "item"], top_k
        )
        return top_matches.selectExpr(
            "query AS user_id", "rank", "item AS course_id", "score"
        )
