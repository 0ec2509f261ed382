"""Text search over catalog names: term-frequency ranking and a term index.

Names are split into maximal runs of Unicode letters or digits and lower-cased.
A term seen n times in a name scores 0.1 × Σ 1/i² (i = 1..n) / (π²/6), so one
hit gives 0.0608 and repeats add less and less; a row's relevance is the mean
score over the query's terms. Stemming is not applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import tokens
from mercato.shop import Shop

BASEL = math.pi ** 2 / 6


def term_score(n: Column) -> Column:
    """Score of a term that occurs n times."""
    harmonic = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0.0),
                           lambda acc, i: acc + F.lit(1.0) / (i * i))
    return F.when(n > 0, F.lit(0.1) * harmonic / F.lit(BASEL)).otherwise(F.lit(0.0))


def fulltext_matches(df: DataFrame, text_col: str, query: str) -> DataFrame:
    """Rows whose text holds every query term, with ``relevance``."""
    query_terms = tokens(F.lit(query))
    terms = tokens(text_col)
    hits = F.forall(query_terms, lambda t: F.array_contains(terms, t))
    total = F.aggregate(query_terms, F.lit(0.0),
                        lambda acc, t: acc + term_score(F.size(F.filter(terms, lambda x: x == t))))
    relevance = F.try_divide(total, F.size(query_terms).cast("double"))
    return df.filter((F.size(query_terms) > 0) & hits).withColumn("relevance", relevance)


def fulltext_search(shop: Shop, query: str = "gear", k: int | None = 10) -> DataFrame:
    """Products whose names hold every query term, by relevance, then name and id; the first k kept."""
    found = (fulltext_matches(shop.products, "product_name", query)
             .select("product_id", "product_name", "price", "relevance")
             .orderBy(F.col("relevance").desc(), F.col("product_name").asc(), F.col("product_id").asc()))
    return found.limit(k) if k is not None else found


FULLTEXT_SEARCH_SQL = r"""
WITH t AS (SELECT product_id, product_name, price,
                  regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+') AS toks FROM products),
s AS (SELECT *, len(list_filter(toks, lambda x: x = 'gear')) AS n FROM t)
SELECT product_id, product_name, price,
       0.1 * list_sum(list_transform(range(1, n + 1), lambda i: 1.0 / (i * i))) / (pi() * pi() / 6) AS relevance
FROM s WHERE n > 0
ORDER BY relevance DESC, product_name, product_id LIMIT 10
"""


def term_postings(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per (term, id): the term and the 1-based positions where it occurs, ascending."""
    exploded = df.select(F.col(id_col), F.posexplode(tokens(text_col)).alias("_pos", "term"))
    return (exploded.groupBy("term", id_col)
            .agg(F.array_sort(F.collect_list((F.col("_pos") + 1).cast("int"))).alias("positions")))


def product_term_postings(shop: Shop) -> DataFrame:
    """The term index of product names."""
    return term_postings(shop.products, "product_id", "product_name")


TERM_POSTINGS_SQL = r"""
WITH t AS (SELECT product_id, regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+') AS toks FROM products),
u AS (SELECT product_id, unnest(toks) AS term, unnest(range(1, len(toks) + 1)) AS pos FROM t)
SELECT term, product_id, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM u GROUP BY term, product_id
"""
