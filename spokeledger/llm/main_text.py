"""The main text of web pages, by two passes of rules over their blocks.

The first pass labels each block on its own from its length, stop-word density and link density:

    G  good: long prose          n  nearly good: shorter prose, or a paragraph
    B  bad: links, or no prose   h  a heading       s  too short to tell

The second lets each run of undecided blocks inherit from the decided blocks at its two ends. Only
the cutting into blocks is Python; both passes are array expressions, and nothing is shuffled.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_union,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokeledger.llm.expressions import let, text_or_empty
from spokeledger.llm.html_blocks import Zone, parse_blocks
from spokeledger.llm.runtime import map_batches

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his in is it not of on or she that the
    they this to was we were which with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "zone": pa.int32(),
            "link_density": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class BlockThresholds:
    """The limits of the first pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.12
    max_link_density: float = 0.35
    max_marked_link_density: float = 0.8
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row, one line per block.

    Blocks that the markup names as menus, adverts, comments and the like take no part. Where a
    page marks its article, the article's edges count as good neighbours, and within it lack of
    stop words alone condemns no block. The blocks around it are judged as on an unmarked page,
    unless the article has a title of its own and more unlinked text than all of them together.

    The text is empty for a null or empty page, and for one without main text. Null ids and URLs
    are passed on, and repeated rows stay repeated. Pages of any length are read whole.
    """

    def cut(ids: pa.Array, urls: pa.Array, html: pa.Array) -> dict:
        blocks = pa.array(
            [parse_blocks(page) for page in html.to_pylist()], _BLOCKS_TYPE
        )
        return {"page_id": ids, "url": urls, "blocks": blocks}

    def kept(takes_part: Callable[[Column], Column], marked: Column) -> Column:
        """The places of the blocks that the two passes keep."""

        def judged(places: Column) -> Column:
            labels = transform(
                places, lambda at: _classify_block(blocks[at], marked, rules)
            )
            keep = _resolve_labels_by_context(
                labels, edge=when(marked, "G").otherwise("B")
            )
            return array_compact(zip_with(keep, places, lambda k, at: when(k, at)))

        places = transform(blocks, lambda block, at: when(takes_part(block), at))
        return let(array_compact(places), judged)

    def outweighs(zone: Column, least_rival: Zone) -> Column:
        """Whether the zones from this one up hold more unlinked text than their lesser rivals."""

        def add(lead: Column, block: Column) -> Column:
            side = when(block["zone"] >= zone, 1).when(
                block["zone"] >= least_rival.value, -1
            )
            return lead + side.otherwise(0) * F.length(block["text"]) * (
                1 - block["link_density"]
            )

        return aggregate(blocks, lit(0.0), add) > 0

    def main_text(zone: Column) -> Column:
        def chosen(titled: Column) -> Column:
            def within(block: Column) -> Column:
                is_title = (block["tag"] == "h1") & (block["zone"] >= Zone.PLAIN.value)
                return (block["zone"] >= zone) | (is_title & ~titled)

            marked = zone > Zone.PLAIN.value
            doubted = marked & ~(titled & outweighs(zone, Zone.PLAIN))
            anywhere = kept(lambda block: block["zone"] >= Zone.PLAIN.value, lit(False))
            others = when(doubted, anywhere).otherwise(array())
            return sort_array(array_union(kept(within, marked), others))

        places = let(
            exists(blocks, lambda x: (x["tag"] == "h1") & (x["zone"] >= zone)), chosen
        )
        return array_join(transform(places, lambda at: blocks[at]["text"]), "\n")

    rows = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), text_or_empty("html")
    )
    schema = f"page_id long, url string, blocks {from_arrow_type(_BLOCKS_TYPE).simpleString()}"
    blocks = col("blocks")
    prose = F.filter(
        blocks, lambda block: block["link_density"] <= rules.max_link_density
    )
    best_zone = greatest(array_max(prose["zone"]), lit(Zone.PLAIN.value))
    # An article with less text than the rest of the main part may be a mere teaser.
    article_leads = outweighs(lit(Zone.ARTICLE.value), Zone.MAIN)
    surest = when(article_leads, Zone.ARTICLE.value).otherwise(Zone.MAIN.value)
    text = let(least(best_zone, surest), main_text)
    return map_batches(rows, cut, schema).select("page_id", "url", text.alias("text"))


def _classify_block(block: Column, marked: Column, rules: BlockThresholds) -> Column:
    """The first pass."""
    text = block["text"]
    length = F.length(block["text"])

    def stop_density(words: Column) -> Column:
        return size(
            F.filter(words, lambda x: x.isin(*sorted(rules.stop_words)))
        ) / size(words)

    is_prose = let(split(lower(text), " "), stop_density) >= rules.min_stop_density
    link_limit = when(marked, rules.max_marked_link_density).otherwise(
        rules.max_link_density
    )
    is_short = length < rules.short_length
    is_paragraph = (block["tag"] == "p") & (~is_short | text.rlike(r"[.!?]\W?$"))
    return (
        when((block["link_density"] > link_limit) | (~marked & text.contains("©")), "B")
        .when(
            ~is_short & is_prose, when(length >= rules.long_length, "G").otherwise("n")
        )
        .when(marked | is_paragraph, "n")
        .when(block["tag"].rlike("^h[1-6]$"), "h")
        .when(is_short, "s")
        .otherwise("B")
    )


def _resolve_labels_by_context(labels: Column, edge: Column) -> Column:
    """The second pass: whether to keep each block, given the labels and that of the page's edges.

    A run between good blocks is kept, and one between bad blocks dropped. Otherwise the good side
    reaches to the run's farthest nearly good block, or back to a heading. On a page without any
    good block, the nearly good ones stand in.
    """

    def with_stand_ins(spelled: Column) -> Column:
        return when(spelled.contains("G"), spelled).otherwise(
            translate(spelled, "n", "G")
        )

    def decide(runs: Column) -> Column:
        def kept(run: Column, at: Column) -> Column:
            def reach(pattern: str) -> Column:
                return F.length(regexp_extract(run, pattern, 0))

            def flags(count: Column) -> Column:
                dropped = array_repeat(lit(False), F.length(run) - count)
                return concat(array_repeat(lit(True), count), dropped)

            after_good = get(runs, at - 1) == "G"
            before_good = get(runs, at + 1) == "G"
            return (
                when(run.isin("G", "B"), array(run == "G"))
                .when(after_good & before_good, flags(F.length(run)))
                .when(after_good, flags(reach("^.*n")))
                .when(before_good, reverse(flags(reach("[nh].*"))))
                .otherwise(flags(lit(0)))
            )

        return flatten(transform(runs, kept))

    spelled = let(concat(edge, array_join(labels, ""), edge), with_stand_ins)
    with_edges = let(regexp_extract_all(spelled, lit("[GB]|[nhs]+"), 0), decide)
    return let(with_edges, lambda flags: F.slice(flags, 2, size(flags) - 2))
