"""Jobs over logged model answers to fraud questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import responses
from riskloom.sources.tables import load

# Jobs of this module, in the order they are documented.
QUERIES = (
    "score_responses",
    "compare_prompts",
)


def score_responses(spark: SparkSession, root: str) -> DataFrame:
    """Word count, conciseness, verdict and keyword correctness of logged answers."""
    return responses.score_responses(load(spark, root, "llm_responses"))


def compare_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, latency and tokens per model and prompt version."""
    return responses.compare_prompts(load(spark, root, "llm_responses"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SCORED_CTE = """
t AS (SELECT *, coalesce(response_text, '') AS txt, lower(coalesce(response_text, '')) AS low FROM llm_responses),
s AS (SELECT *, regexp_replace(txt, '^\\s+|\\s+$', '', 'g') AS stripped FROM t),
scored AS (
  SELECT *, CAST(CASE WHEN stripped = '' THEN 0 ELSE len(regexp_split_to_array(stripped, '\\s+')) END AS INTEGER) AS words,
    coalesce(CASE WHEN contains(lower(expected_answer), 'yes') OR contains(lower(expected_answer), 'fraud')
             THEN contains(low, 'yes') OR contains(low, 'fraud') OR contains(low, 'suspicious') OR contains(low, 'high risk')
             ELSE contains(low, 'no') OR contains(low, 'legitimate') OR contains(low, 'normal') OR contains(low, 'typical') END,
             false) AS correct
  FROM s
)"""

SCORE_RESPONSES_SQL = f"""WITH {_SCORED_CTE}
SELECT response_id, words, words <= 50 AS concise,
  contains(low, 'yes') OR contains(low, 'no') OR contains(low, 'fraud') OR contains(low, 'legitimate') AS has_verdict,
  correct
FROM scored"""

COMPARE_PROMPTS_SQL = f"""WITH {_SCORED_CTE}
SELECT model_name, prompt_version, count(*) AS responses, count(*) FILTER (WHERE correct) / count(*) AS accuracy,
  avg(latency_ms) AS mean_latency_ms, avg(total_tokens) AS mean_tokens
FROM scored GROUP BY model_name, prompt_version"""
