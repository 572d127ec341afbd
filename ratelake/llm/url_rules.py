"""URL filters: allow and block rules, looked up by their rarest token.

A rule names a host, which stands for its subdomains too, and the start of a path; ``*``
in either stands for any characters. Each rule is filed under one token: of the letter and
digit runs that every matching URL must hold, the one that the fewest URLs hold. A URL's
own tokens fetch the rules filed under them, and only those are run as regular expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[0-9A-Za-z]+"
#: Tokens of a pattern that are whole tokens of what it matches: no ``*`` beside them.
WHOLE = "(?<![0-9A-Za-z*])[0-9A-Za-z]+(?![0-9A-Za-z*])"
#: Rules that hold no such token are filed under this one, which every URL has.
ANY = ""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expression_of(host: Column, path: Column) -> Column:
    """Regular expression of a rule over host and path written together."""
    def quoted(text: Column, any_: str) -> Column:
        return F.replace(F.regexp_replace(text, r"[\x00-\x7F&&[^0-9A-Za-z*]]", r"\\$0"), F.lit("*"), F.lit(any_))

    place = F.when(host == "", "[^/]*").otherwise(F.concat(F.lit(r"(?:[^/]*\.)?"), quoted(host, "[^/]*"), F.lit("(?![^/])")))
    return F.concat(F.lit("(?s)^"), place, quoted(path, ".*"))


def filed(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """The distinct rules, each with its expression and the token it is filed under."""
    told = (rules.select(lower_ascii(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").distinct()
            .select(F.concat("host", "path").alias("rule"), "verdict", expression_of(F.col("host"), F.col("path")).alias("expression"),
                    F.array_union(F.regexp_extract_all("host", F.lit(WHOLE), F.lit(0)),
                                  # a path goes on after the rule's, so its last token may be cut
                                  F.regexp_extract_all(F.concat("path", F.lit("*")), F.lit(WHOLE), F.lit(0))).alias("tokens")))
    named = told.withColumn("token", F.explode(F.when(F.size("tokens") == 0, F.array(F.lit(ANY))).otherwise(F.col("tokens"))))
    seen = urls.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    return (named.join(seen, "token", "left").groupBy("rule", "verdict", "expression")
            .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token")))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow",
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, ``host``, ``path``, ``rule``, ``verdict``) of every page.

    ``rules`` holds ``host``, ``path`` and ``verdict``. The longest rule that fits decides;
    of equally long ones the greatest verdict, so that ``block`` goes before ``allow``. No
    rule fits: ``rule`` is null and the verdict ``default``. A URL that is null or holds no
    ``://`` has an empty host and path, which only rules without a host can fit. Null parts
    of a rule are empty. Repeated pages and rules change nothing for others; an empty table
    of pages gives no rows, one of rules the default for all. Other columns are ignored.

    URLs are judged once each, whatever the number of their pages. Rules are joined by
    token, so Spark sends a small set to every task and shuffles a large one.
    """
    split = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    address = F.concat("host", "path")
    tokens = split.select("host", "path", F.explode(F.array_distinct(
        F.concat(F.array(F.lit(ANY)), F.regexp_extract_all(address, F.lit(TOKEN), F.lit(0))))).alias("token"))
    fitting = (tokens.join(filed(rules, tokens.select("token")), "token").where(F.rlike(address, F.col("expression")))
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.char_length("rule").alias("size"), "verdict", "rule")).alias("best")))
    return (split.join(fitting, ["host", "path"], "left")
            .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
