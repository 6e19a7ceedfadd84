"""Tests for each signal used to identify a page's language. All pages and URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from quotemill.llm.language import fit_text_model, identify_languages
from quotemill.llm.markup import address_parts, declared_language, visible_text
from quotemill.llm.queries import page_languages
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.rows import bag, collect_by_key, make_df

PAGE_COLUMNS = "page_id string, url string, html string"
SAMPLES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft nicht zurück ",
    "en": "the quick brown fox jumps over the lazy dog and would never think of going home ",
    "fr": "le renard brun et rapide saute par-dessus le chien paresseux qui rêve déjà ",
}


def make_page(text: str, lang: str | None = None) -> str:
    return f"<html{f' lang={lang}' if lang else ''}><p>{text}</p></html>"


@pytest.fixture(scope="module")
def model():
    rows = [
        *SAMPLES.items(),
        ("EN-us", SAMPLES["en"]),
        (None, "lost"),
        ("de", None),
        ("?", "x"),
    ]
    return fit_text_model(
        with_clashing_columns(make_df("lang string, text string", rows))
    )


def evaluate(column_fn, inputs) -> list:
    df = make_df("value string", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parses_urls_into_host_site_and_suffix():
    cases = {
        "https://me@Blog.Shop.co.uk.:80/a?b=c.d": (
            "blog.shop.co.uk",
            "shop.co.uk",
            "uk",
        ),
        "//a.b.example.de#x": ("a.b.example.de", "example.de", "de"),
        "http://192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
        "not an address": (None, None, None),
        None: (None, None, None),
    }
    assert evaluate(address_parts, cases) == list(cases.values())


def test_extracts_declared_language_and_visible_text_from_html():
    declarations = {
        "<HTML xml:lang='pt-BR'>": "pt",
        '<html><meta content="de" http-equiv="Content-Language">': "de",
        '<html lang="unknown"><p lang="fr">': None,
    }
    assert evaluate(declared_language, declarations) == list(declarations.values())
    html = (
        '<nav>a</nav><script>"</p>"</script><!-- <p>b -->1 < 2<br>c<style>never closed'
    )
    assert evaluate(visible_text, [html])[0].split() == ["1", "<", "2", "c"]


@pytest.mark.parametrize("tag", ["nav", "aside", "footer"])
def test_unclosed_boilerplate_tag_preserves_remaining_text(tag):
    unclosed = f"<div><{tag}>menu</div><article>story</article>"
    cases = {
        unclosed: ["menu", "story"],
        f"{unclosed}<{tag} id=x><a>links</a></{tag.upper()} >end": [
            "menu",
            "story",
            "end",
        ],
        f"<{tag}>a<{tag}>b</{tag}>c</{tag}>story": ["story"],
        f"<{tag}>{'<a>link</a>' * 50_000}</{tag}>story": ["story"],
        f"<{tag}>" * 50_000 + "story": ["story"],
    }
    assert [text.split() for text in evaluate(visible_text, cases)] == list(
        cases.values()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_prefers_text_and_falls_back_to_other_signals(model):
    crawl = [("de", "de.wiki.example")] * 20 + [("fr", "fr.wiki.example")] * 60
    crawl += [("en", "news.example")] * 150 + [("de", "shop.test")] * 30
    rows = [
        (f"p{i}", f"http://{host}/", make_page(SAMPLES[lang] * 3, lang))
        for i, (lang, host) in enumerate(crawl)
    ]
    cases = {
        "text": (
            "//news.example/",
            make_page(SAMPLES["de"].replace("ü", "&uuml;") * 3, "en"),
            "de",
        ),
        "declared": (None, make_page("42", "fr"), "fr"),
        "host": ("http://de.wiki.example/", make_page("42"), "de"),
        "site": ("http://new.wiki.example/", make_page("42"), "fr"),
        "learned_suffix": ("http://new.test/", make_page("42"), "de"),
        "country_suffix": ("http://example.fr/", make_page("42"), "fr"),
        "nothing": (None, None, "en"),
    }
    rows += [(name, url, html) for name, (url, html, _) in cases.items()]
    actual = collect_by_key(
        identify_languages(make_df(PAGE_COLUMNS, rows), model), "page_id"
    )
    assert {name: actual[name].language for name in cases} == {
        n: c[2] for n, c in cases.items()
    }
    assert actual["nothing"].confidence == pytest.approx((150 + 1) / (261 + 3))
    assert actual["nothing"].text_language is None and actual["text"].confidence > 0.99


def test_assigns_language_to_edge_case_and_duplicate_pages(model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<" * 50_000,
        "&#" + "9" * 5000,
        "0 " * 200_000 + SAMPLES["fr"],
    ]
    df = with_clashing_columns(
        make_df(PAGE_COLUMNS, [(None, text, text) for text in texts] * 2)
    )
    actual = identify_languages(df, model).collect()
    assert len(actual) == 2 * len(texts)
    assert all(
        row.language in SAMPLES and 1 / 3 <= row.confidence <= 1 for row in actual
    )


def test_empty_input_returns_undetermined_model_and_no_rows():
    empty_model = fit_text_model(make_df("lang string, text string", []))
    assert empty_model.languages == ("und",)
    assert identify_languages(make_df(PAGE_COLUMNS, []), empty_model).collect() == []


def test_predictions_on_unseen_pages_match_declared_language(spark, corpus_dir):
    actual_df = page_languages(spark, corpus_dir)
    agreement: Counter = bag(
        actual_df.selectExpr("text_language <=> declared", "language = declared")
    )
    assert agreement[True, True] >= 0.95 * agreement.total() > 0
