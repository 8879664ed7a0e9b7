"""Predict a product's category from the words in its description.

The model is a decision list (Yarowsky, 1994): each word maps to the category in which it is most
frequent, and a description is classified by its most reliable word. The rules are stored in a
DataFrame, so the vocabulary needs no size limit and predictions are easy to explain.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from starloom.functions.sql import UNKNOWN_KEY, UNKNOWN_TEXT, exprs, extend, project
from starloom.operators.dedupe import last_per_key
from starloom.operators.joins import lookup

_WORDS = r"array_distinct(regexp_extract_all(lower(product_description), r'[\p{L}\p{M}\p{N}]+', 0))"

# Lower bound of the Wilson score interval (z = 2) for ``hits`` successes in ``uses`` trials.
_WILSON_LOWER_BOUND = "(hits + 2 - 2 * sqrt(hits * (1 - hits / uses) + 1)) / (uses + 4)"

# One in every N labelled products is held out for model evaluation.
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class CategoryModel:
    """Decision list of ``word, category, reliability`` rules, with a fallback if none matches."""

    rules: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> "CategoryModel":
        """Fit the model on rows of ``product_description, category``.

        A word becomes a rule only if it is a significantly better predictor than the majority
        class, so uninformative descriptions do not make the model worse than that baseline.
        """
        majority_aggs = exprs(
            category="min_by(category, struct(-count, category))",
            hits="max(count)",
            uses="sum(count)",
        )
        prior = training_df.groupBy("category").count().agg(*majority_aggs).first()
        threshold = min(prior.hits / prior.uses, 0.5) if prior.uses else 0.5
        words = project(training_df, "category", word=f"explode({_WORDS})")
        rules = (
            words.groupBy("word", "category")
            .count()
            .groupBy("word")
            .agg(*majority_aggs)
        )
        reliable_rules = extend(rules, reliability=_WILSON_LOWER_BOUND).filter(
            f"reliability > {threshold}"
        )
        return cls(
            reliable_rules.select("word", "category", "reliability"), prior.category
        )

    def predict(self, products: DataFrame, key: str) -> DataFrame:
        """Replace ``product_description`` with ``predicted_category``. ``key`` must be unique."""
        words = extend(products, word=f"explode_outer({_WORDS})").drop(
            "product_description"
        )
        rule_columns = {"predicted_category": "category", "reliability": "reliability"}
        candidates = lookup(words, self.rules, ["word"], rule_columns).drop("word")
        best_matches = last_per_key(
            candidates, [key], ["reliability", "predicted_category"]
        )
        prediction = coalesce(
            "predicted_category", lit(self.fallback), expr(UNKNOWN_TEXT)
        )
        return best_matches.drop("reliability").withColumn(
            "predicted_category", prediction
        )


def predict_categories(dim_products: DataFrame) -> DataFrame:
    """Predict categories for unlabelled products and for a held-out evaluation set."""
    split_expr = (
        f"CASE WHEN product_category_description = {UNKNOWN_TEXT} THEN 'unlabelled'"
        f" WHEN product_3nf_id % {_HOLDOUT_MODULUS} = 0 THEN 'held_out' ELSE 'training' END"
    )
    products = project(
        dim_products.filter(f"product_3nf_id <> {UNKNOWN_KEY}"),
        *("product_surr_id", "product_3nf_id", "product_description"),
        row_kind=split_expr,
        actual_category="product_category_description",
    )
    training_df = products.filter("row_kind = 'training'")
    model = CategoryModel.fit(
        project(training_df, "product_description", category="actual_category")
    )
    predictions = model.predict(
        products.filter("row_kind <> 'training'"), "product_surr_id"
    )
    return predictions.drop("product_surr_id")
