"""URL filtering with any number of allow and block rules, without evaluating every rule against every URL.

A token is a lowercased run of ASCII letters and digits. Each rule is indexed by its literal token that occurs in
the fewest URLs. URLs are joined to rules on token, and only those candidates have their regular expressions
evaluated. A rule with no literal token is indexed by the empty token, which is added to every URL.

Rules are rows of (kind, name, verdict, regex, tokens), created by `build_site_rules` and `build_pattern_rules`.
They are matched against the URL from the host onward, with A-Z lowercased in the host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.values import ascii_lower
from wickline.llm.texts import text_or_empty
from wickline.operators.joins import lookup_join
from wickline.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_SUBDOMAINS = r"\A(?:[^/?#]*\.)?"
_HOST_END = r"(?![^/?#])"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from (host, path, verdict) rows, naming each by its host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. A null path matches every path.
    """
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(_SUBDOMAINS), _escape_regex(host), F.lit(_HOST_END), _escape_regex(path)
    )
    return _build_rules(
        sites,
        SITE,
        F.concat(host, path),
        regex,
        F.concat(F.lit("."), host, F.lit("/"), path),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build unanchored, ASCII case-insensitive rules from (pattern, verdict) rows.

    `*` matches any text. `^` matches the start, the end, or one character that is not an ASCII letter or digit.
    """

    def char_to_regex(char: Column) -> Column:
        return (
            F.when(char == "*", ".*")
            .when(char == "^", _SEPARATOR)
            .otherwise(_escape_regex(char))
        )

    pattern = F.col("pattern")
    regex_parts = F.transform(F.split(pattern, ""), char_to_regex)
    return _build_rules(
        patterns,
        PATTERN,
        pattern,
        F.concat(F.lit("(?is)"), F.array_join(regex_parts, "")),
        pattern,
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, pattern, url) for each input row, preserving duplicates.

    The verdict comes from the longest matching site rule (reported as `rule`), falling back to the longest matching
    pattern (reported as `pattern`), then to `default`. Block rules win ties. The host runs from the first `://` to
    `/`, `?`, `#` or the end, and the path continues to `?`, `#` or the end. Both are empty if the URL is null or
    has no `://`.
    """
    urls = pages.groupBy(
        F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")
    ).count()
    host, path, suffix = (
        F.regexp_extract(text_or_empty("url"), _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    tokens = F.array_distinct(
        F.regexp_extract_all(ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0)
    )
    url_tokens = urls.withColumn("address", F.concat(host, path, suffix))
    url_tokens = url_tokens.withColumn("token", F.explode(F.array_append(tokens, "")))

    is_match = F.rlike("address", "regex")
    precedence = F.struct(
        F.col("kind") == SITE,
        F.length("name"),
        F.col("verdict") == BLOCK,
        "kind",
        "name",
        "verdict",
    )
    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens.select("token")), "token", "left"
    )
    best_matches = candidates.groupBy("page_id", "url", "count").agg(
        F.max(F.when(is_match, precedence)).alias("best")
    )
    return best_matches.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        F.when(F.col("best.kind") == SITE, F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("best.kind") == PATTERN, F.col("best.name")).alias("pattern"),
        "url",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Replace each rule's `tokens` with the `token` least frequent in the URLs, breaking ties by rule frequency."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": ""}
    )
    rule_counts = rule_tokens.groupBy("token").agg(F.count("*").alias("rules"))
    url_counts = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    counts = materialize(
        rule_counts.join(url_counts, "token", "left").fillna({"urls": 0})
    )
    rarest_token = F.min(F.struct("urls", "rules", "token"))["token"].alias("token")
    return materialize(
        lookup_join(rule_tokens, counts, "token")
        .groupBy("kind", "name", "verdict", "regex")
        .agg(rarest_token)
    )


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, literal: Column
) -> DataFrame:
    """Build rule rows, dropping those with a null name. Only tokens delimited on both sides in `literal` are used."""
    token_pattern = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    verdict_error = F.raise_error(
        F.concat(F.lit(f"the verdict must be {ALLOW} or {BLOCK} in the rule "), name)
    )
    return df.filter(name.isNotNull()).select(
        F.lit(kind).alias("kind"),
        name.alias("name"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        regex.alias("regex"),
        F.array_distinct(
            F.regexp_extract_all(ascii_lower(literal), F.lit(token_pattern), 0)
        ).alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
