"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.chain_crf import ChainModel, fit
from cinelake.llm.frames import sanitize_text
from cinelake.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MARKING_TAGS,
    Block,
    Element,
    leaf_blocks,
)
from cinelake.llm.workers import map_rows, map_text_batches
from cinelake.operators.grouping import with_column_evaluated_once
from cinelake.workspace import repartition_small_input

TRAINING_CHAINS = 2000

# Initial weights for training. They also act as the fallback for features absent from the labelled pages.
DEFAULT_MODEL = ChainModel(
    {
        "bias": -2.0,
        f"region={ARTICLE}": 8.0,
        f"region={FURNITURE}": -16.0,
        "links=3": -6.0,
        "links=4": -12.0,
        "tag=p": 1.0,
        "tag=h1": 2.0,
        "copyright=True": -3.0,
        "prose=3": 1.5,
        "prose=4": 1.5,
        "central=True": 2.0,
    },
    [[0.5, 0.0], [0.0, 0.5]],
)

_MAX_BLOCKS_PER_CHAIN = 48


def extract_main_text(
    pages: DataFrame, model: ChainModel, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks of the page that the model labels as content, joined by newlines.

    The text is empty for null HTML and for pages without content. Pages are decoded independently, so ids may be null
    or duplicated, and large inputs are not shuffled.
    """

    def extract_batch(documents: pa.Array) -> list[str]:
        return [
            "\n".join(
                block.text
                for block, is_content in zip(
                    blocks, model.decode(extract_block_features(blocks))
                )
                if is_content
            )
            for blocks in map(leaf_blocks, documents.to_pylist())
        ]

    return with_column_evaluated_once(
        repartition_small_input(pages),
        "text",
        map_text_batches(html_col, extract_batch, "string"),
    )


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    main_text: str | None = None,
    chains: int = TRAINING_CHAINS,
    prior: ChainModel = DEFAULT_MODEL,
) -> ChainModel:
    """Fit a model on at most ``chains`` sequences of up to 48 blocks, from pages sampled by content hash.

    Labels come from the ``main_text`` column: a block is content if it matches a line of that text. Pages without
    a reference text are labelled from their article markup, or skipped if they have no reliable markup.
    Each page is also added with its markup hints removed, so that the model learns not to depend on them. Training
    starts from ``prior``, which is also the result if no page has labels.
    """
    input_df = pages.select(
        sanitize_text(html_col).alias("html"),
        F.col(main_text) if main_text else F.lit(None).cast("string"),
    )
    sampled_pages = input_df.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < chains
    )
    labelled = map_rows(
        sampled_pages.distinct(),
        _generate_labelled_chains,
        "features array<array<string>>, labels array<boolean>",
    )
    sample = (
        labelled.orderBy(F.xxhash64("features", "labels"))
        .limit(chains)
        .toArrow()
        .to_pydict()
    )
    return fit(list(zip(sample["features"], sample["labels"])), prior)


def extract_block_features(blocks: list[Block], marks: bool = True) -> list[list[str]]:
    """Return the CRF features of each block. If ``marks`` is false, treat semantic elements as plain ``div`` tags."""
    parents = [block.element.parent for block in blocks]
    main_container = max(parents, key=lambda parent: parent.chars, default=None)
    default_region = (
        "outside" if marks and _has_reliable_article_markup(blocks) else "unmarked"
    )

    def get_tag_name(element: Element) -> str:
        return element.tag[:12] if marks or element.tag not in MARKING_TAGS else "div"

    return [
        [
            "bias",
            "region=" + (marks and element.region or default_region),
            "tag=" + get_tag_name(element),
            "parent=" + get_tag_name(parent),
            "grandparent=" + get_tag_name(parent.parent or parent),
            f"links={round(4 * link_density)}",
            f"words={text.count(' ').bit_length()}",
            f"sentence={text[-1] in '.!?。！？'}",
            f"copyright={'©' in text}",
            f"prose={round(4 * parent.chars / (main_container.chars or 1))}",
            f"central={main_container.first_block <= index < main_container.end_block}",
            f"place={4 * index // len(blocks)}",
        ]
        for index, ((text, link_density, element), parent) in enumerate(
            zip(blocks, parents)
        )
    ]


def _has_reliable_article_markup(blocks: list[Block]) -> bool:
    """Return whether article markup covers over a third of the text, excluding links and boilerplate."""
    weights = {ARTICLE: 2, FURNITURE: 0, "": -1}
    return (
        sum(
            weights[element.region] * len(text) * (1 - link_density)
            for text, link_density, element in blocks
        )
        > 0
    )


def _generate_labelled_chains(
    pages: Iterator[tuple[str, str | None]],
) -> Iterator[tuple[list[list[str]], list[bool]]]:
    for html, main_text in pages:
        blocks = leaf_blocks(html)
        if main_text is not None:
            lines = {" ".join(line.split()) for line in main_text.split("\n")}
            labels = [block.text in lines for block in blocks]
        elif _has_reliable_article_markup(blocks):
            labels = [
                block.element.region == ARTICLE and block.link_share < 0.8
                for block in blocks
            ]
        else:
            continue
        for features in (
            extract_block_features(blocks),
            extract_block_features(blocks, marks=False),
        ):
            for start in range(0, len(blocks), _MAX_BLOCKS_PER_CHAIN):
                yield features[start : start + _MAX_BLOCKS_PER_CHAIN], labels[
                    start : start + _MAX_BLOCKS_PER_CHAIN
                ]
