"""Care briefings written by a language model, checked, with the fixed template as fallback.

Each triaged high-risk event becomes a prompt built JVM-side from its facts
(one JSON object per event).  Events that carry the same facts share one
prompt, so the model is asked once per distinct prompt: prompts are keyed by
their SHA-256, deduplicated with a map-side partial aggregate, written by
the model from the executors (``mapInPandas``), stored, and joined back to
every event on the key.  A reply is kept only if it is exactly three
bullet lines; anything else (no writer, an error, a timeout, prose, two or
four bullets) falls back to the fixed three-line template, and ``source``
says which one wrote the row.  Every triaged event gets exactly one row.
"""

from __future__ import annotations

import http.client
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans.alerting import briefing_text

# Instructions given to the model with every prompt.
SYSTEM_PROMPT = (
    "You are a clinical operations assistant. From the JSON facts of one high-risk patient "
    "alert, write a briefing for the care team as exactly three bullet lines, each starting "
    "with '- ': first the patient and their risk flags, second the encounter and diagnosis, "
    "third the blood pressure reading and whether a person must review the alert. Use only "
    "the facts given; do not add advice, greetings or any other text."
)
# Event fields the prompt carries.
PROMPT_FIELDS = (
    "patient_id", "age", "type_2_diabetes", "hypertension", "encounter_id", "encounter_type",
    "primary_dx_code", "primary_dx_description", "systolic_bp", "diastolic_bp", "status",
    "alert_reason", "review_required",
)
# A bullet line: a dash, star, dot or "1." / "1)" mark, then the text.
BULLET_PATTERN = r"^\s*(?:[-*\u2022]|\d+[.)])\s+(\S.*)$"

Writer = Callable[[str, str], "str | None"]

WRITTEN_SCHEMA = "prompt_key string, reply string, model_error string"


def three_bullets(reply: F.Column) -> F.Column:
    """The reply as three '- ' lines if it is exactly three non-empty bullet lines, else NULL."""
    lines = F.filter(F.split(reply, r"\r?\n"), lambda x: x.rlike(r"\S"))
    bullet = lambda x: x.rlike(BULLET_PATTERN)
    ok = (F.size(lines) == 3) & F.forall(lines, bullet)
    text = F.transform(lines, lambda x: F.concat(F.lit("- "), F.trim(F.regexp_extract(x, BULLET_PATTERN, 1))))
    return F.when(reply.isNotNull() & ok, F.array_join(text, "\n"))


def chat_writer(url: str, model: str, api_key: str | None = None, timeout: float = 30.0,
                max_tokens: int = 300) -> Writer:
    """A writer that asks an OpenAI-compatible chat-completions endpoint at ``url``.

    Temperature 0 keeps replies as repeatable as the endpoint allows.
    """
    def write(system: str, prompt: str) -> str | None:
        body = json.dumps({
            "model": model,
            "temperature": 0,
            "max_tokens": max_tokens,
            "messages": [{"role": "system", "content": system}, {"role": "user", "content": prompt}],
        }).encode("utf-8")
        headers = {"Content-Type": "application/json"}
        if api_key:
            headers["Authorization"] = f"Bearer {api_key}"
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            choice = json.loads(resp.read().decode("utf-8"))["choices"][0]
        if choice.get("finish_reason") == "length":
            raise ValueError("the reply was cut off")
        return choice["message"]["content"]
    return write


def briefing_prompt() -> F.Column:
    """The event's facts as one JSON object, the text the model is asked about."""
    return F.to_json(F.struct(*[F.col(c) for c in PROMPT_FIELDS]))


def _asker(writer: Writer, system: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, prompt in zip(pdf["prompt_key"], pdf["prompt"]):
                try:
                    rows.append((key, writer(system, prompt), None))
                except (http.client.HTTPException, OSError, ValueError, KeyError, IndexError, TypeError) as e:
                    rows.append((key, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["prompt_key", "reply", "model_error"])
    return ask


def write_replies(prompts: DataFrame, writer: Writer, replies_path: str, system: str = SYSTEM_PROMPT,
                  concurrency: int | None = None) -> DataFrame:
    """One stored reply per distinct ``prompt_key``; later actions read the stored copy.

    ``concurrency`` caps the number of tasks asking the model at once.
    """
    distinct = prompts.groupBy("prompt_key").agg(F.min("prompt").alias("prompt"))
    if concurrency:
        distinct = distinct.repartition(concurrency)
    written = distinct.mapInPandas(_asker(writer, system), WRITTEN_SCHEMA)
    written.write.mode("errorifexists").parquet(replies_path)
    return prompts.sparkSession.read.schema(WRITTEN_SCHEMA).parquet(replies_path)


def generated_briefings(triaged: DataFrame, writer: Writer | None, replies_path: str, model: str | None = None,
                        concurrency: int | None = None) -> DataFrame:
    """A checked model briefing per triaged event, or the template where the model's reply fails.

    Returns event_offset, alert_reason, briefing, source ('model' or
    'template'), model (the model's name where it wrote the row) and
    model_error (why the model gave no reply, if it failed).
    """
    events = triaged.select(
        "event_offset", "alert_reason", briefing_prompt().alias("prompt"), briefing_text().alias("_template")
    ).withColumn("prompt_key", F.sha2(F.col("prompt"), 256))
    if writer is None:
        checked = F.lit(None).cast("string")
        joined = events.withColumn("model_error", F.lit("no writer configured"))
    else:
        replies = write_replies(events.select("prompt_key", "prompt"), writer, replies_path, concurrency=concurrency)
        joined = events.join(replies, "prompt_key", "left")
        checked = three_bullets(F.col("reply"))
    out = joined.withColumn("_checked", checked)
    by_model = F.col("_checked").isNotNull()
    error = (
        F.when(by_model, F.lit(None).cast("string"))
        .when(F.col("model_error").isNotNull(), F.col("model_error"))
        .otherwise(F.lit("reply is not three bullet lines"))
    )
    return out.select(
        "event_offset", "alert_reason",
        F.coalesce(F.col("_checked"), F.col("_template")).alias("briefing"),
        F.when(by_model, F.lit("model")).otherwise(F.lit("template")).alias("source"),
        F.when(by_model, F.lit(model)).cast("string").alias("model"),
        error.alias("model_error"),
    )
