import re
from random import Random

from tests.llm.texts import (
    assert_input_columns_preserved,
    collect_sorted_by_id,
    table,
    with_conflicting_columns,
)
from tillbook.llm.url_filter import with_url_verdict

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def collect_url_verdicts(spark, urls, rules):
    pages_df = table(spark, PAGES_SCHEMA, list(enumerate(urls)))
    return [
        tuple(row)[2:]
        for row in collect_sorted_by_id(
            with_url_verdict(pages_df, table(spark, RULES_SCHEMA, rules))
        )
    ]


def test_verdicts_match_hand_computed_cases(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "Example.net", "/en/"),
        ("allow", "tie.org", None),
        ("block", "tie.org", ""),
        ("block", None, "/"),
        (None, "com", "/"),
    ]
    expected = {
        "http://a.EXAMPLE.net/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/#/en/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.com/a\nb://c.net/": ("É.com", "/a\nb://c.net/", None, "allow"),
        "://tie.org": ("tie.org", "", "tie.org", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "s://a.net/"
        + "\U0010ffff" * 10**5: ("a.net", "/" + "\U0010ffff" * 10**5, "net/", "block"),
    }
    assert (
        collect_url_verdicts(spark, [*expected] * 2, rules * 2)
        == [*expected.values()] * 2
    )


def test_nested_rules_across_range_partitions_match_brute_force(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = Random(3)

    def generate_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", ""], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/a", "/b", "/", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(250)
    ]
    urls = ["s://" + "".join(generate_host_and_path(5)) for _ in range(1000)]
    urls += [f"s://b.a/a/{n}" for n in range(500)]

    def find_longest_match(url: str) -> tuple:
        host, path = re.fullmatch("s://([^/]*)(.*)", url).groups()
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if rule_host
            and f".{host}".endswith(f".{rule_host}")
            and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]

    assert collect_url_verdicts(spark, urls, rules) == [
        find_longest_match(url) for url in urls
    ]


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert collect_url_verdicts(spark, [], [("block", "net", "/")]) == []
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, "s://a.net/")])
    )
    result_df = with_url_verdict(
        pages_df, table(spark, RULES_SCHEMA, []), default="block"
    )
    assert_input_columns_preserved(result_df)
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [(None, "block")]
