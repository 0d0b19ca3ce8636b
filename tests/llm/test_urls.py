import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ferrybook.llm.queries import URL_RULES, read_table, url_verdicts
from ferrybook.llm.urls import Rule, TemplateTreeConfig, filter_urls
from tests.llm.support import collect_by_id
from tests.support import row_multiset, get_executed_plan, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"


def _reference_url_tree(
    urls: list[tuple[int, list[str], bool | None]],
    config: TemplateTreeConfig,
    template: str = "",
) -> dict:
    """Recursively compute each page's template and verdict from one host's (id, remaining segments, label) tuples."""

    def get_known_labels(members: list[tuple]) -> list[bool]:
        return [label for _, _, label in members if label is not None]

    def have_similar_rates(left: list[bool], right: list[bool]) -> bool:
        pooled_rate = sum(left + right) / len(left + right)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(left) + 1 / len(right))
        )
        return (
            abs(sum(left) / len(left) - sum(right) / len(right))
            <= config.max_z * std_error
        )

    children = defaultdict(list)
    bins = defaultdict(list)
    merged = defaultdict(list)
    for page_id, segments, label in urls:
        children[segments[0] if segments else None].append(
            (page_id, segments[1:], label)
        )
    labels = get_known_labels(terminal_urls := children.pop(None, []))
    is_blocked = (
        labels
        and (sum(labels) + config.smoothing / 2) / (len(labels) + config.smoothing)
        >= config.min_purity
    )
    verdicts = {
        page_id: (template or "/", "block" if is_blocked else "allow")
        for page_id, _, _ in terminal_urls
    }

    rare_segments = [
        segment
        for segment, members in children.items()
        if len(members) < config.min_urls
    ]
    for segment, members in children.items():
        if (
            segment not in rare_segments
            and len(labels := get_known_labels(members)) >= config.min_labels
        ):
            bins[20 * sum(labels) // len(labels)].append(segment)
    bin_labels = {
        bin_id: [label for name in names for label in get_known_labels(children[name])]
        for bin_id, names in bins.items()
    }
    for bin_id, names in bins.items():
        merged[
            max(
                (len(other), other_id)
                for other_id, other in bin_labels.items()
                if have_similar_rates(bin_labels[bin_id], other)
            )
        ] += names
    branches = {
        f"{{{min(names)},...}}": names for names in merged.values() if len(names) > 1
    }
    branches |= (
        {"*": rare_segments} if len(rare_segments) >= config.min_variants else {}
    )
    branches |= {
        name: [name]
        for name in children.keys()
        - {name for names in branches.values() for name in names}
    }
    for branch, names in branches.items():
        verdicts |= _reference_url_tree(
            [url for name in names for url in children[name]],
            config,
            f"{template}/{branch}",
        )
    return verdicts


def test_templates_and_verdicts_match_reference_tree(frame):
    rng = random.Random(1)
    config = TemplateTreeConfig()
    urls_by_host = defaultdict(list)
    for page_id in range(1_500):
        path_choices = [
            ["en", "de", "fr"],
            ["a/b/c/d/e/f", "a/b/x", f"u{page_id % 300}x"],
            ["ads", "news", "news", "blog"],
        ]
        path = "/".join(map(rng.choice, path_choices[: rng.choice([0, 2, 3, 3, 3])]))
        label = rng.choice(
            [
                None,
                rng.random()
                < (0.97 if "ads" in path else 0.6 if "fr" in path else 0.1),
            ]
        )
        urls_by_host[rng.choice("aaab")].append(
            (page_id, path.split("/") if path else [], label)
        )
    rows = [
        (n, f"http://{host}/{'/'.join(path)}", is_bad)
        for host, urls in urls_by_host.items()
        for n, path, is_bad in urls
    ]
    results = collect_by_id(
        filter_urls(
            frame(f"{PAGES_SCHEMA}, bad boolean", *rows), [], F.col("bad"), config
        )
    )
    expected = _reference_url_tree(urls_by_host["a"], config) | _reference_url_tree(
        urls_by_host["b"], config
    )
    assert {
        page_id: (row.template, row.verdict) for page_id, row in results.items()
    } == expected
    assert any(
        template.endswith("/e/f/ads") and verdict == "block"
        for template, verdict in expected.values()
    )


def test_first_rule_takes_precedence_when_lengths_tie(frame):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/xy")]
    pages_df = frame(PAGES_SCHEMA, (1, "http://a.org/xy"))
    assert [
        filter_urls(pages_df, ordered).first().verdict
        for ordered in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_template_learned_from_content_blocks_unfetched_page(spark, frame, tmp_path):
    fetched = [
        (lang, f"<!DOCTYPE html><HTML dir=ltr LANG='{lang}-CH'>")
        for lang in ["de", "en"] * 8
    ]
    pages = [("de", None), ("en", "<html>"), *fetched]
    rows = [
        (page_id, f"http://a.org/{lang}/{page_id}", html)
        for page_id, (lang, html) in enumerate(pages)
    ]
    frame(f"{PAGES_SCHEMA}, html string", *rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    results = collect_by_id(url_verdicts(spark, str(tmp_path)))
    assert [(results[n].rule, results[n].verdict) for n in (0, 1)] == [
        (None, "block"),
        (None, "allow"),
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = {
        "https://Example.COM/en/A?x=/1#y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "http://b.net:80/es/": ("b.net:80", "/es/", None, "allow"),
        "://net/fr/\nx#/": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(PAGES_SCHEMA, *[(None, url) for url in cases]).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict"
    )
    result_df = filter_urls(pages_df.union(pages_df), URL_RULES)
    assert collect_rows(result_df, "host", "path", "rule", "verdict") == row_multiset(
        *cases.values(), *cases.values()
    )
    assert not re.search("Python|Pandas|Arrow|NestedLoop", get_executed_plan(result_df))


def test_templates_generalise_merge_and_block_only_at_high_purity(frame):
    labelled = [
        (f"a.org/user/name{letter}/ads/{n}.html", True)
        for n, letter in enumerate("abcdefghij")
    ]
    labelled += [
        (f"a.org/{branch}/{n}", False) for branch in ("news", "blog") for n in range(20)
    ]
    labelled += [(f"a.org/forum/{n}", n % 2 == 0) for n in range(40)]
    labelled += [(f"a.org/docs/{n}", None) for n in range(9)]
    labelled += [("b.org/once/1", True)]
    unlabelled = {
        "a.org/user/newcomer/ads/77.html": ("/user/*/ads/{n}.html", 11 / 12, "block"),
        "a.org/user/namea/about": ("/user/*/about", 0.5, "allow"),
        "a.org/news/99": ("/{blog,...}/{n}", 1 / 42, "allow"),
        "a.org/forum/99": ("/forum/{n}", 0.5, "allow"),
        "a.org/docs/123e4567-e89b-12d3-a456-426614174000": ("/docs/{id}", 0.5, "allow"),
        "b.org/user/namea/ads/1.html": ("/user/namea/ads/{n}.html", 0.5, "allow"),
        "b.org/once/2": ("/once/{n}", 2 / 3, "allow"),
        "b.org" + "/x" * 50_000: ("/x" * 50_000, 0.5, "allow"),
        "b.org": ("/", 0.5, "allow"),
    }
    urls = [*[(url, None) for url in unlabelled], *labelled]
    pages_df = frame(
        f"{PAGES_SCHEMA}, spam boolean",
        *[(n, f"http://{url}", spam) for n, (url, spam) in enumerate(urls)],
    )
    results = collect_by_id(filter_urls(pages_df, [], F.col("spam")))
    assert [
        (results[n].template, results[n].purity, results[n].verdict) for n in range(9)
    ] == list(unlabelled.values())


def test_rules_label_templates_and_override_template_verdicts(frame):
    rules = [
        *[Rule("block", "a.org", f"/s{n}x") for n in range(12)],
        Rule("allow", "a.org", "/kept"),
    ]
    paths = ["new", "kept", *[f"s{n}x" for n in range(12)]]
    results = collect_by_id(
        filter_urls(
            frame(
                PAGES_SCHEMA,
                *[(n, f"http://a.org/{path}") for n, path in enumerate(paths)],
            ),
            rules,
        )
    )
    assert (results[0].template, results[0].rule, results[0].verdict) == (
        "/*",
        None,
        "block",
    )
    assert (results[1].template, results[1].rule, results[1].verdict) == (
        "/*",
        "a.org/kept",
        "allow",
    )


def test_handles_empty_input_and_rejects_unknown_verdict(frame):
    assert filter_urls(frame(PAGES_SCHEMA), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "org")


def test_every_page_in_standard_dataset_gets_a_verdict(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results = collect_by_id(url_verdicts(spark, data_dir))
    assert len(results) == read_table(spark, data_dir, "pages").count()
    assert {row.verdict for row in results.values() if row.rule} == {"allow", "block"}
    assert {row.verdict for row in results.values() if not row.rule} == {
        "allow",
        "block",
    }
