"""Hosts of URLs and the site domain they belong to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level labels under which a two-letter country code keeps three labels
# (as in shop.example.com.cn): generic names and Chinese province codes.
COUNTRY_SECOND_LEVEL = (
    "cat coop int museum pro travel xxx com net gov org mil edu biz info name ac co ed gv nt "
    "bj hz sh tj cq he nm ln jl hl js zj ah hb hn gd gx hi sc gz yn xz sn gs qh nx xj tw hk mo "
    "fj ha jx sd"
).split()


def url_host(url: Column) -> Column:
    """Lower-cased text after '://' up to the first '/', '?', '#' or ':'; '' without '://'."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))).otherwise(F.lit(""))


def site_domain(host: Column) -> Column:
    """Drop 'www.'; keep short and IPv4 hosts; else the last two labels, or three
    when the second-last is a listed second-level label under a two-letter code."""
    d = F.regexp_replace(host, r"\Awww\.", "")
    labels = F.split(d, r"\.", -1)
    n = F.size(labels)
    last, second = F.element_at(labels, -1), F.element_at(labels, -2)
    last_two = F.concat_ws(".", second, last)
    last_three = F.concat_ws(".", F.element_at(labels, -3), second, last)
    is_ipv4 = d.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z")
    country = second.isin(*COUNTRY_SECOND_LEVEL) & last.rlike(r"\A[a-z]{2}\z")
    return (F.when((n <= 2) | is_ipv4, d)
            .when(country, last_three)
            .otherwise(last_two))
