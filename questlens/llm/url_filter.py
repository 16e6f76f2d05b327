"""URL filtering using site rules and a weighted term blocklist matched with Aho-Corasick."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate
from pyspark.sql.pandas.types import from_arrow_schema

from questlens.llm.corpus import null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")

_VERDICT_SCHEMA = pa.schema(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TermBlocklist:
    """Terms that identify unwanted sites.

    Any `strict` term blocks a URL. `soft` terms block it when at least `min_soft_terms` distinct
    terms match and their weights sum to at least `min_soft_weight`.
    """

    strict: tuple[str, ...]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Terms for adult, gambling, pharmacy, spam and tracking sites. Common words have the lowest weight.
DEFAULT_TERM_BLOCKLIST = TermBlocklist(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "adult x",
        "online casino",
        "viagra",
        "cialis",
    ),
    soft={
        **dict.fromkeys(
            ("casino", "bets", "betting", "poker", "roulette", "jackpot"), 0.75
        ),
        **dict.fromkeys(("escort", "nude", "pills", "spam", "warez", "payday"), 0.75),
        **dict.fromkeys(
            ("adult", "sex", "webcam", "bet", "slots", "pharmacy", "loans"), 0.5
        ),
        **dict.fromkeys(
            ("ads", "track", "tracker", "crack", "torrent", "replica"), 0.5
        ),
        **dict.fromkeys(
            ("free", "cheap", "win", "bonus", "buy", "hot", "click", "farm"), 0.25
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    site_rules: Mapping[str, str] | None = None,
    blocklist: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict` and blocklist hits.

    `site_rules` maps 'host/path' to 'allow' or 'block'. A rule matches its host and all subdomains
    by path prefix. The longest matching rule applies, with ties broken by the longer host. If no
    rule matches, the blocklist determines the verdict. Terms are matched case-insensitively against
    the full percent-decoded URL and must be bounded by non-letters, so 'essex' doesn't match 'sex'.

    A null URL, or one without '://', has an empty host and path and matches no rule. Long URLs are
    not truncated. Duplicate rows and null ids pass through, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    rule_trie = _index_by_host(site_rules or {})

    @arrow_udf(from_arrow_schema(_VERDICT_SCHEMA))
    def classify(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(blocklist)
        for columns in batches:
            rows = [
                _score_terms(url, automaton, blocklist)
                | _find_best_rule(host, path, rule_trie)
                for url, host, path in zip(*(column.to_pylist() for column in columns))
            ]
            yield pa.array(rows, pa.struct(_VERDICT_SCHEMA))

    url = null_to_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _UPPER.lower()
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return (
        pages.select("page_id", url, host.alias("host"), path.alias("path"))
        .withColumn("judgement", classify("url", "host", "path"))
        .select("page_id", "host", "path", "judgement.*")
    )


def _index_by_host(site_rules: Mapping[str, str]) -> dict:
    """Build a trie keyed by reversed host labels. Each node stores its rules under the key None."""

    def make_node() -> defaultdict:
        return defaultdict(make_node)

    root = make_node()
    for rule, verdict in site_rules.items():
        if verdict not in ("allow", "block"):
            raise ValueError(
                f"Rule {rule!r} must say 'allow' or 'block', not {verdict!r}."
            )
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node[label]
        node.setdefault(None, []).append((slash + path, rule, verdict))
    return root


def _find_best_rule(host: str, path: str, node: dict) -> dict:
    best_match = {}
    for label in reversed(host.split(".")):
        if label not in node:
            break
        node = node[label]
        for prefix, rule, verdict in node.get(None, ()):
            if path.startswith(prefix) and len(rule) >= len(best_match.get("rule", "")):
                best_match = {"rule": rule, "verdict": verdict}
    return best_match


def _normalize_words(text: str) -> str:
    return _NON_LETTER_PATTERN.sub(" ", text.casefold()).strip()


def _build_automaton(blocklist: TermBlocklist) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in (*blocklist.soft, *blocklist.strict):
        normalized = _normalize_words(term)
        for variant in (normalized, normalized.replace(" ", "")):
            automaton.add_word(variant, (term, len(variant), term in blocklist.strict))
    automaton.make_automaton()
    return automaton


def _score_terms(
    url: str, automaton: ahocorasick.Automaton, blocklist: TermBlocklist
) -> dict:
    normalized = f" {_normalize_words(unquote(url))} "
    strict_terms, soft_terms = set(), set()
    for end_index, (term, length, is_strict) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        if normalized[end_index - length] == normalized[end_index + 1] == " ":
            (strict_terms if is_strict else soft_terms).add(term)
    weight = sum(blocklist.soft[term] for term in sorted(soft_terms))
    meets_soft_threshold = (
        len(soft_terms) >= blocklist.min_soft_terms
        and weight >= blocklist.min_soft_weight
    )
    return {
        "verdict": "block" if strict_terms or meets_soft_threshold else "allow",
        "strict_hits": len(strict_terms),
        "soft_hits": len(soft_terms),
        "soft_weight": weight,
        "terms": sorted(strict_terms | soft_terms),
    }
