"""Filter out documents that are too short, too repetitive, or don't tokenise like prose.

Each vocabulary has bands (accepted ranges) for characters per token, byte-fallback share and token
entropy, by script and language. A document passes if it is within the band of any vocabulary, so
poor coverage in one vocabulary does not exclude a language. Evaluation is per row, with no shuffle.
"""

from collections.abc import Mapping
from math import sqrt
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starloom.llm.batches import Columns, apply_text_udf, report
from starloom.llm.fertility import Fertility, Vocabulary, main_script
from starloom.llm.repetition import COUNTS, compute_text_counts

# Entropy estimates are unreliable below this token count.
_MIN_ENTROPY_TOKENS = 100


class FertilityBand(NamedTuple):
    """Expected metric ranges for ordinary prose in one script or language, for one vocabulary."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_collision_entropy: float

    def fault(self, metrics: Fertility) -> str | None:
        """Return the name of the first out-of-range metric, or None if all are in range.

        Shorter texts get a wider tolerance because their metrics are noisier.
        """
        tolerance = 1 / sqrt(max(metrics.n_tokens, 1))
        if metrics.fallback_share > self.most_fallback_share + tolerance:
            return "fallback_share"
        lower = self.least_chars_per_token
        upper = self.most_chars_per_token
        if (
            not lower * (1 - tolerance)
            <= metrics.chars_per_token
            <= upper * (1 + tolerance)
        ):
            return "chars_per_token"
        is_low_entropy = metrics.collision_entropy < self.least_collision_entropy * (
            1 - tolerance
        )
        return (
            "collision_entropy"
            if is_low_entropy and metrics.n_tokens >= _MIN_ENTROPY_TOKENS
            else None
        )


# Bands per vocabulary file, keyed by 'script/language' or by script. 'Other' is the fallback.
FERTILITY_BANDS = {
    "piece_bpe_32k.model": {
        "Latin": FertilityBand(1.6, 6.0, 0.10, 5.5),
        "Latin/en": FertilityBand(1.7, 6.0, 0.05, 5.8),
        "Latin/de": FertilityBand(1.7, 5.0, 0.05, 5.8),
        "Latin/fr": FertilityBand(1.7, 5.0, 0.05, 5.8),
        "Latin/es": FertilityBand(1.7, 5.0, 0.05, 5.6),
        "Cyrillic": FertilityBand(1.4, 4.0, 0.10, 5.0),
        "Greek": FertilityBand(0.8, 2.5, 0.25, 3.5),
        "Arabic": FertilityBand(0.8, 2.5, 0.25, 3.3),
        "Hebrew": FertilityBand(0.7, 2.5, 0.35, 3.3),
        "Devanagari": FertilityBand(0.7, 2.5, 0.40, 3.3),
        "Thai": FertilityBand(0.7, 2.5, 0.30, 4.0),
        "Han": FertilityBand(0.5, 2.5, 0.65, 5.0),
        "Hiragana": FertilityBand(0.6, 2.5, 0.45, 4.5),
        "Katakana": FertilityBand(0.6, 2.5, 0.45, 4.5),
        "Hangul": FertilityBand(0.6, 2.5, 0.50, 3.3),
        "Other": FertilityBand(0.3, 6.0, 1.00, 2.0),
    },
    "byte_bpe_multi_50k.tiktoken": {
        "Latin": FertilityBand(2.0, 6.0, 0.10, 6.0),
        "Cyrillic": FertilityBand(1.6, 4.5, 0.20, 5.5),
        "Greek": FertilityBand(1.5, 3.5, 0.15, 5.5),
        "Arabic": FertilityBand(1.2, 3.5, 0.20, 5.0),
        "Hebrew": FertilityBand(1.2, 3.5, 0.20, 5.0),
        "Han": FertilityBand(0.6, 3.0, 0.65, 5.5),
        "Hiragana": FertilityBand(0.8, 3.0, 0.45, 5.5),
        "Katakana": FertilityBand(0.8, 3.0, 0.45, 5.0),
        "Hangul": FertilityBand(1.0, 3.0, 0.60, 5.5),
        "Other": FertilityBand(0.6, 6.0, 0.50, 4.0),
    },
}

_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in COUNTS)}, base_failed boolean, kept boolean,"
    " reason string, script string, vocabulary string, n_tokens bigint, chars_per_token double,"
    " fallback_share double, entropy double, collision_entropy double"
)


class QualityRules(NamedTuple):
    """Quality thresholds that a document must meet.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by 5-grams repeated in the text.
        bands: As in ``FERTILITY_BANDS``. Vocabularies are tried in order until one passes.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Mapping[str, Mapping[str, FertilityBand]] = FERTILITY_BANDS


def evaluate_quality(
    docs: DataFrame, tokenizer_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, filter result and ``Fertility`` metrics.

    ``base_failed`` flags texts that are too short (including null or empty) or too repetitive.
    ``kept`` is true unless there is a rejection ``reason``. Metrics come from the ``vocabulary``
    that passed, or the first if none did. Rows are evaluated independently, regardless of id or
    length. If ``lang`` is missing, null or has no band, the band of the text's main script applies.
    """
    return report(docs, _build_quality_column(docs, tokenizer_dir, rules))


def drop_low_quality(
    docs: DataFrame, tokenizer_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return docs.filter(_build_quality_column(docs, tokenizer_dir, rules)["kept"])


def _build_quality_column(
    docs: DataFrame, tokenizer_dir: str, rules: QualityRules
) -> Column:
    vocabularies = [Vocabulary.load(Path(tokenizer_dir, name)) for name in rules.bands]

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> Columns:
        counts = compute_text_counts(texts)
        too_short = counts["n_words"] < rules.min_words
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        checks = [
            _check_fertility(text, language, vocabularies, rules)
            for text, language in zip(
                texts.to_pylist(), languages.to_pylist(), strict=True
            )
        ]
        failure_reasons, scripts, vocabulary_names, metrics = zip(*checks, strict=True)
        reasons = [
            (
                "n_words"
                if is_short
                else "n_repeat_words" if is_repetitive else failure_reason
            )
            for is_short, is_repetitive, failure_reason in zip(
                too_short, too_repetitive, failure_reasons, strict=True
            )
        ]
        return {
            **counts,
            "base_failed": too_short | too_repetitive,
            "kept": [reason is None for reason in reasons],
            "reason": reasons,
            "script": scripts,
            "vocabulary": vocabulary_names,
            **dict(zip(Fertility._fields, zip(*metrics, strict=True), strict=True)),
        }

    lang_expr = "lang" if "lang" in docs.columns else "NULL"
    return apply_text_udf(docs, evaluate_batch, _SCHEMA, f"string({lang_expr})")


class _FertilityCheck(NamedTuple):
    fault: str | None
    script: str
    vocabulary: str
    measured: Fertility


def _check_fertility(
    text: str, language: str | None, vocabularies: list[Vocabulary], rules: QualityRules
) -> _FertilityCheck:
    script, failed_checks = main_script(text), []
    for vocabulary in vocabularies:
        bands = rules.bands[vocabulary.name]
        metrics = vocabulary.meter()(text)
        band = bands.get(f"{script}/{language}") or bands.get(script) or bands["Other"]
        failure_reason = "no_letters" if script == "None" else band.fault(metrics)
        check = _FertilityCheck(failure_reason, script, vocabulary.name, metrics)
        if failure_reason is None:
            return check
        failed_checks.append(check)
    return failed_checks[0]
