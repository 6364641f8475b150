"""Scoring of logged model answers to fraud questions, and prompt/model comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keywords: any of these makes an answer carry a verdict.
VERDICT_WORDS = ("yes", "no", "fraud", "legitimate")
# Keywords of an answer that agrees the case is fraud, and of one that says it is not.
POSITIVE_WORDS = ("yes", "fraud", "suspicious", "high risk")
NEGATIVE_WORDS = ("no", "legitimate", "normal", "typical")


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def score_responses(responses: DataFrame, concise_words: int = 50) -> DataFrame:
    """Word count, conciseness, verdict presence and keyword correctness per logged answer."""
    text = F.coalesce(F.col("response_text"), F.lit(""))
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    words = F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, r"(?U)\s+")))
    low = F.lower(text)
    expects_fraud = _contains_any(F.lower(F.col("expected_answer")), ("yes", "fraud"))
    correct = F.when(expects_fraud, _contains_any(low, POSITIVE_WORDS)).otherwise(_contains_any(low, NEGATIVE_WORDS))
    return responses.select("response_id", words.cast("int").alias("words"),
                            (words <= concise_words).alias("concise"),
                            _contains_any(low, VERDICT_WORDS).alias("has_verdict"),
                            F.coalesce(correct, F.lit(False)).alias("correct"))


def compare_prompts(responses: DataFrame) -> DataFrame:
    scored = responses.join(score_responses(responses).select("response_id", "correct"), "response_id")
    return scored.groupBy("model_name", "prompt_version").agg(
        F.count(F.lit(1)).alias("responses"),
        (F.count_if(F.col("correct")) / F.count(F.lit(1))).alias("accuracy"),
        F.avg("latency_ms").alias("mean_latency_ms"), F.avg("total_tokens").alias("mean_tokens"))
