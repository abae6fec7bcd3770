"""All pages generated in these tests are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from cinelake.llm import queries
from cinelake.llm.chain_crf import ChainModel, fit
from cinelake.llm.html_blocks import leaf_blocks
from cinelake.llm.html_extraction import (
    DEFAULT_MODEL,
    extract_main_text,
    train_extractor,
)
from tests.llm.support import (
    assert_columns_preserved,
    read_source_texts,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{menu}</nav></header><div role=dialog>{long}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot"><p>{long}</p></div>{more}<footer>{short}</footer>
        </article><section id=comments><article><p>{long}</p></article></section></main><aside><p>{long}</p></aside>""",
    "named": """<div class=topMenu>{menu}</div><div class="page has-sidebar"><div class=post-content><h1>{title}</h1>
        {body}{more}<form><p>{long}</form></div><div class=sidebar><p>{long}</div></div><div id=footer>{long}</div>""",
    "plain": """<div>{menu}</div><div>{short}</div><table><tr><td><h1>{title}</h1>{body}{more}<td>{menu}</table>
        <div>&copy; {short}</div>""",
    "obscure": """<div class=x1><p>{long}</div><div class=x2>{menu}</div><div class=x3><div class=x4><h1>{title}</h1>
        {body}{more}</div><div class=x5><h3>{short}</h3><div><b>{short}</b><p>{long}</div><div><p>{long}</div></div>
        </div><div class=x6>{menu}<p>&copy; {short}</div>""",
}


def generate_pages(spark, rng, layouts, count):
    pages = []
    for _ in range(count):
        title, *paragraphs = [
            generate_prose(rng, 5),
            *(
                f"{generate_prose(rng, rng.randint(2, 90))}."
                for _ in range(rng.randint(4, 9))
            ),
        ]
        first_paragraph, *other_paragraphs = (
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        )
        menu = f"<ul>{''.join(f'<li><a href=/>{generate_prose(rng, 2)}</a>' for _ in range(5))}</ul>"
        template_vars = {
            "title": title,
            "body": first_paragraph,
            "more": "".join(other_paragraphs),
            "menu": menu,
        }
        template_vars |= {
            "short": generate_prose(rng, 3),
            "long": f"{generate_prose(rng, 30)}.",
        }
        pages.append(
            (
                LAYOUTS[rng.choice(layouts)].format(**template_vars),
                "\n".join([title, *paragraphs]),
            )
        )
    return spark.createDataFrame(pages, "html string, truth string")


def compute_extraction_accuracy(pages_df, model):
    return np.mean(
        [
            page.text == page.truth
            for page in extract_main_text(pages_df, model).collect()
        ]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n&nbsp; e<p>&lt;p&gt; &amp;amp; &#x1F600;&copy",
            ["a bc d e", "<p> &amp; 😀©"],
        ),
        (
            "<head><title>t</title><style>p{}</style><body><SCRIPT>'</p>'</SCRIPT >x<!-- <p>y -->z",
            ["xz"],
        ),
        (
            "<div title='a>b'>one<div>two</div>three</i></p></div>1 < 2",
            ["one", "two", "three", "1 < 2"],
        ),
        (
            "<p>a<svg><text>b</text></svg>c<button>d</button></p><div hidden><p>e</div><svg/>f",
            ["ac", "f"],
        ),
        ("<p style='display: none'>gone<p>here", ["here"]),
        ("<p>&#" + "9" * 5000 + ";<!-- never closed", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</table>" * 50_000 + '<a b="' * 50_000, ["deep"]),
    ],
    ids=["references", "scripts", "nesting", "unread", "hidden", "cut off", "hostile"],
)
def test_leaf_blocks(markup, blocks):
    assert [block.text for block in leaf_blocks(markup)] == blocks


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(11)
    for length in range(9):
        weights, transitions = rng.normal(size=length), rng.normal(size=(2, 2)).tolist()
        model = ChainModel(
            {str(i): weight for i, weight in enumerate(weights.tolist())}, transitions
        )
        scores = {
            labels: weights @ labels
            + sum(transitions[a][b] for a, b in zip(labels, labels[1:]))
            for labels in product([False, True], repeat=length)
        }
        assert tuple(model.decode([[str(i)] for i in range(length)])) == max(
            scores, key=scores.get
        )


def test_training_learns_label_self_transitions():
    examples = [
        ([[str(label)], *[["same"]] * n], [label] * (n + 1))
        for label in (False, True)
        for n in range(6)
    ]
    model = fit(examples, ChainModel({}, [[0, 0], [0, 0]]))
    assert all(model.decode(chain) == labels for chain, labels in examples)


def test_supervised_training_learns_layouts_without_semantic_markup(spark):
    rng = random.Random(12)
    layouts = ["plain", "obscure"]
    untrained_model = ChainModel({}, [[0, 0], [0, 0]])
    model = train_extractor(
        generate_pages(spark, rng, layouts, 60),
        main_text="truth",
        prior=untrained_model,
    )
    assert (
        compute_extraction_accuracy(generate_pages(spark, rng, layouts, 100), model)
        >= 0.98
    )


def test_model_trained_on_source_pages_generalizes_to_other_layouts(spark, data_dir):
    model = train_extractor(queries.read_corpus_table(spark, data_dir, "pages"))
    assert (
        compute_extraction_accuracy(
            generate_pages(spark, random.Random(13), list(LAYOUTS), 150), model
        )
        >= 0.98
    )


def test_extracts_articles_from_source_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = sorted(read_source_texts(data_dir, "pages", "page_id", "html").items())
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        collect_sorted_rows(queries.main_texts(spark, data_dir).drop("url")) == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [
        (None, None),
        (1, "<nav>menu"),
        (1, "<nav>menu"),
        (2, ""),
        (3, "<main>" + "<p>word." * 20_000),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, "page_id long, html string"),
        "text",
        "features",
    )
    extracted_df = extract_main_text(pages_df, train_extractor(pages_df, chains=20))
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n".join(["word."] * 20_000)),
    ]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected
    assert_columns_preserved(extracted_df, "features")
    assert (
        train_extractor(pages_df.limit(0)) == DEFAULT_MODEL
        and extract_main_text(pages_df.limit(0), DEFAULT_MODEL).isEmpty()
    )
