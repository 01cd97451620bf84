"""URL filtering based on host and path rules and a weighted vocabulary of blocklisted terms."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.llm.arrays import decode_texts
from weekfeat.llm.execution import make_batch_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCHES_SCHEMA = "struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>"
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklisted terms.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


# Terms typical of gambling, adult, pharmacy and spam sites. Lower-weighted terms are also common on benign sites.
DEFAULT_URL_VOCABULARY = UrlVocabulary(
    strict=(
        "casino",
        "casinos",
        "cialis",
        "hentai",
        "porn",
        "porno",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        **dict.fromkeys(
            (
                "adult",
                "bets",
                "betting",
                "escort",
                "jackpot",
                "keygen",
                "nude",
                "pills",
                "poker",
            ),
            1.5,
        ),
        **dict.fromkeys(
            (
                "ads",
                "bet",
                "crack",
                "dating",
                "payday",
                "replica",
                "sex",
                "slots",
                "spam",
                "track",
            ),
            1.0,
        ),
        **dict.fromkeys(
            (
                "bonus",
                "buy",
                "cash",
                "cheap",
                "click",
                "free",
                "hot",
                "live",
                "webcam",
                "win",
            ),
            0.5,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = DEFAULT_URL_VOCABULARY,
) -> DataFrame:
    """Add an allow or block ``verdict`` for the ``url`` of every row in ``pages``, without a shuffle.

    ``host`` follows the first ``://``, with ASCII letters lowercased; ``path`` follows it up to ``?`` or ``#``. The
    longest matching ``rule`` applies, and block rules take precedence on ties. If no rule matches, the verdict is
    based on the vocabulary matches in the full URL: ``strict_terms``, ``soft_terms`` and ``soft_weight``.

    A null URL, or one without ``://``, has an empty host and path; a null URL matches no terms and is allowed.
    Duplicate rows are preserved, and the output columns overwrite existing columns with the same names.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    matches = _match_terms(pages.sparkSession, vocabulary)
    is_blocked = (F.size(matches["strict_terms"]) > 0) | (
        (F.size(matches["soft_terms"]) >= vocabulary.min_soft_terms)
        & (matches["soft_weight"] >= vocabulary.min_soft_weight)
    )
    vocabulary_verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW)
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in conditions),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in conditions),
                vocabulary_verdict,
            ),
            **{field.name: matches[field.name] for field in _MATCHES_ARROW_TYPE},
        }
    )


def _match_terms(spark: SparkSession, vocabulary: UrlVocabulary) -> Column:
    """Find all vocabulary terms in each URL with a single Aho-Corasick scan, regardless of vocabulary size."""
    strict = frozenset(vocabulary.strict)
    soft = dict(vocabulary.soft)
    automaton = ahocorasick.Automaton()
    for term in strict | soft.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_url(url: str) -> tuple[list[str], list[str], float]:
        matches = automaton.iter(url) if len(automaton) else ()
        terms = {
            term
            for last, term in matches
            if _is_whole_word(url, last + 1 - len(term), last + 1)
        }
        soft_terms = sorted(terms - strict)
        return (
            sorted(terms & strict),
            soft_terms,
            float(sum(soft[term] for term in soft_terms)),
        )

    def match_batch(urls: pa.Array) -> pa.Array:
        return pa.array(
            [match_url(unquote(url).lower()) for url in decode_texts(urls)],
            _MATCHES_ARROW_TYPE,
        )

    return make_batch_udf(spark, match_batch, _MATCHES_SCHEMA)("url")


def _is_whole_word(url: str, start: int, end: int) -> bool:
    """Check that a match has no adjacent letter, to avoid false positives such as ``essex`` and ``alphabet``."""
    return (
        not url[max(start - 1, 0) : start].isalpha()
        and not url[end : end + 1].isalpha()
    )
