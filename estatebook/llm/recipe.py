"""Training corpus configuration shared by the jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from estatebook.llm.corpus import in_fold
from estatebook.llm.mixing import MixtureLevel, Mixture
from estatebook.llm.toxicity import ToxicityModel, fit_toxicity

NUM_SHARDS = 40

# Sources by domain. Unlisted sources default to "web".
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 45, "books": 25, "reference": 20, "forums": 10}
LANGUAGE_WEIGHTS = {"en": 3}


def build_training_mixture(token_budget: int | None = None, seed: int = 0) -> Mixture:
    """Build a mixture of at most two epochs per source, with a default budget of 80% of the corpus."""
    domain = lit("web")
    for name, sources in DOMAINS.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source", {}),
    ]
    return Mixture(levels, token_budget, share=0.8, max_epochs=2, seed=seed)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from toxicity model training."""
    return in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language filter training."""
    return in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))
