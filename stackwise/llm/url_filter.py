"""Judge page addresses by host rules and by a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
an address. A term counts only where it stands as a whole word. One strict
term, or several different soft ones, reject the page.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address alone.
STRICT_TERMS = ("ads-track", "adserver", "casino", "doubleclick", "escort", "malware", "phishing", "porn", "porno", "sex-cam", "torrent", "viagra", "warez", "xxx")
#: Terms that reject an address in company.
SOFT_TERMS = ("ad", "ads", "adult", "affiliate", "banner", "bet", "betting", "bonus", "click", "coupon", "crack", "dating", "free", "hot", "jackpot", "keygen", "loan", "nude", "pills", "poker", "promo", "sex", "sponsor", "track", "tracker", "win")

Rule = tuple[str, str, str]


def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for weight, words in ((False, soft), (True, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    if len(terms):
        terms.make_automaton()
    return terms


def term_hits(terms: ahocorasick.Automaton, address: str) -> tuple[set[str], set[str]]:
    """Different strict and soft terms with no letter or digit next to them."""
    found: tuple[set[str], set[str]] = set(), set()
    if len(terms):
        for last, (word, strict) in terms.iter(address):
            before, after = address[: last + 1 - len(word)][-1:], address[last + 1 : last + 2]
            if not before.isalnum() and not after.isalnum():
                found[not strict].add(word)
    return found


def matching_rule(rules: dict[str, dict[str, str]], host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that covers an address, as host and path together, and its verdict."""
    labels = host.split(".")
    above = (".".join(labels[i:]) for i in range(len(labels)))
    fits = [(name + start, verdict) for name in above for start, verdict in rules.get(name, {}).items() if path.startswith(start)]
    return max(fits, key=lambda fit: len(fit[0]), default=(None, None))


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    max_soft: int = 1,
) -> DataFrame:
    """Allow or block every address.

    ``rules`` are (verdict, host, path): a rule covers its host and all hosts
    below it where the path starts with the rule's path; the longest decides.
    Other addresses are blocked by one strict term or by more than ``max_soft``
    different soft terms, wherever these stand in the address. Returns the id with ``host`` (A-Z in lower case),
    ``path``, ``rule`` (null where none fits), ``verdict``, ``n_strict`` and
    ``n_soft``. A null address has an empty host and path and is
    allowed; one without "://" has them empty too and is judged by its terms. Repeated rows are judged one by one.
    """
    by_host: dict[str, dict[str, str]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, {})[path] = verdict
    added = {"host": pa.string(), "path": pa.string(), "rule": pa.string(), "verdict": pa.string(), "n_strict": pa.int64(), "n_soft": pa.int64()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = term_automaton(strict, soft)
        for batch in batches:
            rows = []
            for host, path, url in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "url"))):
                rule, verdict = matching_rule(by_host, host, path)
                n_strict, n_soft = map(len, term_hits(terms, url.lower()))
                verdict = verdict or ("block" if n_strict or n_soft > max_soft else "allow")
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            columns = list(zip(*rows)) or [()] * len(added)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, added.values())], [id_col, *added])

    # (?s): an address may hold line breaks
    after = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(F.col(id_col).alias("id"), F.translate(after, upper, lower).alias("host"), path.alias("path"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    kind = pages.schema[id_col].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string, n_strict long, n_soft long")
