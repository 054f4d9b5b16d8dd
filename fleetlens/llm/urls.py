"""URL filtering with an inverted index that keys each rule by its rarest literal token.

Each URL is matched only against the regular expressions indexed under its own tokens, so the cost
per URL is nearly independent of the number of rules.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import with_kernel_columns
from fleetlens.llm.corpus import text_of

MAX_RULES = 500_000

_TOKEN_PATTERN = "[a-z0-9]+"
_CATCH_ALL_TOKEN = ""
_URL_PARTS_PATTERN = "(?s)://([^/?#]*)([^?#]*)([^#]*)"
_WILDCARDS = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}

# Pages with no useful training text: adult, gambling and spam sites, login and checkout pages,
# session and search links, ads and downloads. Words that are harmless in a path only match when
# followed by the rest of a hostname.
UNWANTED_PATTERNS = (
    "^porn^",
    "^xxx^",
    "^adult^*.*/",
    "^casino^",
    "^sportsbook^",
    "^bets^*.*/",
    "^viagra^",
    "^pills^*.*/",
    "^spam^*.*/",
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/signup^",
    "/cart/",
    "/checkout^",
    "^add-to-cart=",
    "^phpsessid=",
    "^jsessionid=",
    "^replytocom=",
    "/search?*q=",
    "^adserver^",
    "^ads^*.*/",
    "/ads/*/click^",
    "/*.exe^",
    "/*.apk^",
    "/*.torrent^",
)


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host, path and query, with tokens that any match must contain."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool = False

    def precedence(self) -> tuple:
        """Return a sort key that prioritizes site rules, then longer rules, then ``block``."""
        return self.is_site, len(self.name), self.verdict == "block", self.name


def _tokenize(text: str) -> list[str]:
    return re.findall(_TOKEN_PATTERN, text.encode().lower().decode())


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule that matches a host and its subdomains on paths starting with ``path``."""
    host = host.encode().lower().decode()
    path_regex = re.escape(path) if path else r"(?:[/?]|\Z)"
    regex = rf"\A(?:[^/?]*\.)?{re.escape(host)}{path_regex}"
    complete_tokens = _tokenize(
        host + path.rstrip(string.ascii_letters + string.digits)
    )
    return UrlRule(host + path, verdict, regex, tuple(complete_tokens), is_site=True)


def pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Build a case-insensitive rule that matches a pattern anywhere in the URL.

    ``*`` matches any text, and ``^`` matches a separator or either end of the URL.
    """
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    # Text next to a wildcard or at either end of the pattern may match only part of a URL token.
    indexable_text = re.sub(r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "*", f"*{pattern}*")
    return UrlRule(pattern, verdict, f"(?ais){regex}", tuple(_tokenize(indexable_text)))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_parts() -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract(text_of("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _lower_ascii(host), path, query


def index_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, list[UrlRule]]:
    """Index each rule by whichever of its tokens appears in the fewest URLs.

    Ties go to the token used by the fewest rules. A rule with no complete token is checked against
    every URL. Only counts for tokens that appear in rules are collected to the driver.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"The index is broadcast, so it takes at most {MAX_RULES} rules"
        )
    rule_counts = Counter(token for rule in rules for token in set(rule.tokens))
    rule_tokens = pages.sparkSession.createDataFrame(
        pa.table({"token": pa.array(list(rule_counts), pa.string())})
    )
    tokens = F.regexp_extract_all(
        _lower_ascii(F.concat(*_url_parts())), F.lit(_TOKEN_PATTERN), 0
    )
    url_tokens = pages.select(F.explode(F.array_distinct(tokens)).alias("token"))
    url_counts = dict(
        url_tokens.join(F.broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
        .collect()
    )
    index = defaultdict(list)
    for rule in rules:
        frequencies = {
            token: (url_counts.get(token, 0), rule_counts[token])
            for token in rule.tokens
        }
        index[min(frequencies, key=frequencies.get, default=_CATCH_ALL_TOKEN)].append(
            rule
        )
    return dict(index)


def find_matching_rule(index: Mapping[str, list[UrlRule]], url: str) -> UrlRule | None:
    """Return the highest-precedence match among the rules indexed under the tokens of ``url``."""
    candidates = [
        rule
        for token in {_CATCH_ALL_TOKEN, *_tokenize(url)}
        for rule in index.get(token, ())
    ]
    candidates.sort(key=UrlRule.precedence, reverse=True)
    return next((rule for rule in candidates if re.search(rule.regex, url)), None)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matching site ``rule`` or ``pattern``, and ``verdict``.

    ``pages`` must have a ``url`` column. The host follows the first ``://`` and is ASCII-lowercased;
    the path excludes the query and fragment. A URL that matches no rule gets the ``default``
    verdict, or is blocked if it has no host (e.g. it is null or lacks ``://``). Rows are not
    shuffled, and duplicate rows get the same verdict.
    """
    index = index_rules(pages, rules)

    def match_batch(urls: pa.Array) -> list[list]:
        matches = [find_matching_rule(index, url) for url in urls.to_pylist()]
        return [
            [rule.name if rule and rule.is_site else None for rule in matches],
            [rule.name if rule and not rule.is_site else None for rule in matches],
            [rule.verdict if rule else None for rule in matches],
        ]

    host, path, query = _url_parts()
    schema = "rule string, pattern string, verdict string"
    classified = with_kernel_columns(
        pages, match_batch, schema, F.concat(host, path, query)
    )
    verdict = F.coalesce("verdict", F.when(host == "", "block").otherwise(default))
    return classified.withColumns({"host": host, "path": path, "verdict": verdict})
