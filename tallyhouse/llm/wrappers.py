"""Main text extraction from web pages using per-host wrapper induction.

Each page is aligned with its host's most common DOM tree, whose nodes become the host's *slots*.
Text that appears in the same slot on most pages is treated as template. The main content is the
subtree in which the text varies across pages.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import split_batches
from tallyhouse.llm.dom import FLOW_TAGS, HEADING_TAGS, Node, align_trees, parse_page
from tallyhouse.llm.frames import join_lookup, let, read_corpus_table, text_or_empty
from tallyhouse.sources.scratch import materialize

TEMPLATE_SHARE = 0.6

# Share of the varying text required of the content node: any node, or an <article> element.
_CONTENT_SHARE = 2 / 3
_ARTICLE_SHARE = 0.2
# If less than this share of the content varies, treat it as a duplicated article, not as template.
_DUPLICATE_SHARE = 0.2
_PROSE_TAGS = HEADING_TAGS | {"p"}
_TREE_CACHE_SIZE = 1024
_PAGE_BATCH_SIZE = 256
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_BLOCK_FIELDS = (
    "nodes array<int>, texts array<string>, digests array<long>, prose array<int>"
)


def extract_main_text(
    pages: DataFrame, template_share: float = TEMPLATE_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the ``html`` in each row of ``pages``.

    The text has one line per block, with character references decoded and whitespace collapsed. A
    block is template if it appears in the same slot on at least ``template_share`` of the host's
    distinct pages, and on at least two. Menus, ads and comments also vary, so they are detected
    from their markup. The headline and the paragraphs of an ``<article>`` element are kept, even
    when shared between articles.

    Wrappers are learned from all pages using partially aggregated counts, so no task collects an
    entire host. Each page is parsed once, in full. A page falls back to its own tree if it is the
    only one on its host, has a null url or matches none of the host's content. Null or empty html
    yields empty text. Ties between trees are broken by their serialized form. Duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    df = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("text")
    )
    *passthrough_fields, host_field, _ = df.schema
    parsed_fields = StructType.fromDDL(f"tree string, {_BLOCK_FIELDS}")
    parsed = materialize(
        df.mapInArrow(
            _parse_pages, StructType([*passthrough_fields, host_field, *parsed_fields])
        )
    )
    return join_lookup(
        parsed, _induce_wrappers(parsed, template_share), "host"
    ).mapInArrow(
        _apply_wrappers,
        StructType([*passthrough_fields, *StructType.fromDDL("text string")]),
    )


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _induce_wrappers(parsed: DataFrame, template_share: float) -> DataFrame:
    """Build a JSON ``wrapper`` per ``host`` with its ``model`` tree and statistics for its ``slots``."""
    pages = parsed.filter("host IS NOT NULL AND size(nodes) > 0")
    models = materialize(
        pages.groupBy("host", "tree")
        .count()
        .groupBy("host")
        .agg(F.max(F.struct("count", F.length("tree"), "tree")).tree.alias("model"))
    )
    slot_values = F.transform(
        F.arrays_zip("nodes", "digests", "prose"),
        lambda block: F.struct(
            F.col("slots")[block.nodes].alias("slot"),
            block.digests.alias("digest"),
            block.prose.alias("prose"),
        ),
    )
    distinct_pages = materialize(
        join_lookup(pages.drop("texts"), models, "host")
        .withColumn("slots", _slot_column(F.col("tree"), F.col("model")))
        .select("host", slot_values.alias("filling"))
        .distinct()
        .select("host", "filling.slot", "filling.digest", "filling.prose")
    )
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    slot_value_counts = (
        distinct_pages.select(
            "host", F.inline(_distinct_structs(F.arrays_zip("slot", "digest", "prose")))
        )
        .groupBy("host", "slot", "digest")
        .agg(F.count("*").alias("pages"), F.sum("prose").alias("prose"))
    )
    is_constant = (F.col("pages") > 1) & (
        F.col("pages") >= template_share * F.col("host_pages")
    )
    return (
        join_lookup(slot_value_counts, page_counts, "host")
        .groupBy("host", "slot")
        .agg(
            F.sum(F.when(is_constant, 0).otherwise(F.col("prose"))).alias("varying"),
            F.sum("prose").alias("total"),
            F.collect_list(F.when(is_constant, F.col("digest"))).alias("constants"),
        )
        .groupBy("host")
        .agg(
            F.collect_list(F.struct("slot", "varying", "total", "constants")).alias(
                "slots"
            )
        )
        .join(models, "host")
        .select("host", F.to_json(F.struct("model", "slots")).alias("wrapper"))
    )


def _distinct_structs(values: Column) -> Column:
    """Deduplicate an array of structs by sorting, since ``array_distinct`` compares all pairs."""
    return let(
        F.sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values, lambda x, i: ~x.eqNullSafe(F.get(sorted_values, i - 1))
        ),
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page into its tree and each block's node, text, hash and non-link character count."""
    for batch in split_batches(batches):
        trees, page_blocks = zip(*map(parse_page, batch["text"].to_pylist()))

        def map_blocks(func, dtype: pa.DataType) -> pa.Array:
            return pa.array(
                [list(map(func, blocks)) for blocks in page_blocks], pa.list_(dtype)
            )

        yield pa.record_batch(
            {name: batch[name] for name in ("page_id", "url", "host")}
            | {
                "tree": pa.array(map(json.dumps, trees), pa.string()),
                "nodes": map_blocks(lambda block: block.node, pa.int32()),
                "texts": map_blocks(lambda block: block.text, pa.string()),
                "digests": map_blocks(lambda block: _hash_text(block.text), pa.int64()),
                "prose": map_blocks(
                    lambda block: 0 if block.linked else len(block.text), pa.int32()
                ),
            }
        )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _deserialize_tree(tree_json: str) -> list[Node]:
    return [Node(*fields) for fields in json.loads(tree_json)]


def _assign_slots(tree: list[Node], alignment: dict[int, int]) -> list[int]:
    """Map each node to its aligned model node, falling back to its parent's slot."""
    slots = []
    for i, node in enumerate(tree):
        slots.append(alignment[i] if i in alignment else slots[node.parent])
    return slots


def _slot_column(tree: Column, model: Column) -> Column:
    @F.arrow_udf("array<int>")
    def slots_udf(trees: pa.Array, models: pa.Array) -> pa.Array:
        @lru_cache(_TREE_CACHE_SIZE)
        def compute_slots(tree_json: str, model_json: str) -> list[int]:
            return _assign_slots(
                _deserialize_tree(tree_json),
                align_trees(
                    _deserialize_tree(tree_json), _deserialize_tree(model_json)
                ),
            )

        return pa.array(
            map(compute_slots, trees.to_pylist(), models.to_pylist()),
            pa.list_(pa.int32()),
        )

    return slots_udf(tree, model)


class _Wrapper:
    """A host's extraction rules: the template text hashes by slot, and the main content slot."""

    def __init__(self, wrapper_json: str):
        fields = json.loads(wrapper_json)
        self.model = _deserialize_tree(fields["model"])
        self.varying, total_chars = [0] * len(self.model), [0] * len(self.model)
        self.template = set()
        for slot in fields["slots"]:
            self.varying[slot["slot"]], total_chars[slot["slot"]] = (
                slot["varying"],
                slot["total"],
            )
            self.template.update((slot["slot"], digest) for digest in slot["constants"])

        self.content = _find_content_node(self.model, self.varying)
        if self._is_copied_article(
            largest_slot := _find_content_node(self.model, total_chars), total_chars
        ):
            self.content, article_slots = largest_slot, _subtree_range(
                self.model, largest_slot
            )
            self.template = {
                entry for entry in self.template if entry[0] not in article_slots
            }

    def _is_copied_article(self, slot: int, total_chars: list[int]) -> bool:
        """Check whether a slot is constant only because all of the host's pages show the same article."""
        varying_chars = _subtree_char_counts(self.model, self.varying)
        total_chars = _subtree_char_counts(self.model, total_chars)
        has_headline = any(
            self.model[i].tag == "h1" for i in _subtree_range(self.model, slot)
        )
        # A node that holds all the text and wraps a varying article is the page container.
        content_slots = _subtree_range(self.model, self.content)
        varying_tags = {self.model[i].tag for i in content_slots if self.varying[i]}
        has_varying_article = (
            self.content > slot
            and "h1" in varying_tags
            and not varying_tags <= HEADING_TAGS
        )
        is_page = slot == 0 or (
            total_chars[slot] == total_chars[0] and has_varying_article
        )
        is_article = self.model[slot].tag == "article" or (has_headline and not is_page)
        return not varying_chars[0] or (
            is_article and varying_chars[slot] < _DUPLICATE_SHARE * total_chars[slot]
        )


def _subtree_char_counts(tree: list[Node], char_counts: list[int]) -> list[int]:
    """Count the characters in each node's subtree, excluding boilerplate (``furniture``) nodes."""
    subtree_chars = [
        0 if node.furniture else count for node, count in zip(tree, char_counts)
    ]
    for i in range(len(tree) - 1, 0, -1):
        subtree_chars[tree[i].parent] += subtree_chars[i]
    return subtree_chars


def _subtree_range(tree: list[Node], root: int) -> range:
    after_subtree = (i for i in range(root + 1, len(tree)) if tree[i].parent < root)
    return range(root, next(after_subtree, len(tree)))


def _find_content_node(tree: list[Node], char_counts: list[int]) -> int:
    """Return the largest qualifying ``<article>``, or else the deepest container with most of the text."""
    subtree_chars = _subtree_char_counts(tree, char_counts)
    articles = [i for i, node in enumerate(tree) if node.tag == "article"]
    if candidates := [
        i for i in articles if subtree_chars[i] > _ARTICLE_SHARE * subtree_chars[0]
    ]:
        return max(candidates, key=subtree_chars.__getitem__)
    # A node with sibling body text is only part of the content, so don't descend into it.
    text_containers = {
        i for i, count in enumerate(char_counts) if count and not tree[i].furniture
    }
    text_containers |= {
        node.parent
        for i, node in enumerate(tree)
        if node.tag in _PROSE_TAGS and subtree_chars[i]
    }
    paragraph_counts = Counter(node for node, count in zip(tree, char_counts) if count)
    content_node = 0
    for i, node in enumerate(tree):
        is_dominant_child = (
            node.parent == content_node
            and subtree_chars[i] >= _CONTENT_SHARE * subtree_chars[0] > 0
        )
        if (
            is_dominant_child
            and content_node not in text_containers
            and node.tag not in FLOW_TAGS
            and paragraph_counts[node] < 2
        ):
            content_node = i
    return content_node


def _apply_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(_TREE_CACHE_SIZE)(_Wrapper)

    @lru_cache(_TREE_CACHE_SIZE)
    def align_to_wrapper(tree_json: str, wrapper: str | None) -> tuple:
        tree = _deserialize_tree(tree_json)
        wrapper = wrapper and load_wrapper(wrapper)
        return tree, wrapper, align_trees(tree, wrapper.model) if wrapper else {0: 0}

    for batch in batches:
        # Trees can be arbitrarily large, so clear the caches for each batch to bound memory use.
        load_wrapper.cache_clear()
        align_to_wrapper.cache_clear()
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            chunk = batch.slice(start, _PAGE_BATCH_SIZE)
            texts = pa.array(
                "\n".join(
                    _extract_content_blocks(
                        page, *align_to_wrapper(page["tree"], page["wrapper"])
                    )
                )
                for page in chunk.drop_columns(["page_id", "url", "host"]).to_pylist()
            )
            yield chunk.select(["page_id", "url"]).append_column("text", texts)


def _extract_content_blocks(
    page: dict, tree: list[Node], wrapper: _Wrapper | None, alignment: dict[int, int]
) -> Iterator[str]:
    """Yield the text of a page's main content blocks, skipping template and boilerplate."""
    slots = _assign_slots(tree, alignment)
    template = wrapper.template if wrapper else ()
    constant_mask = [
        (slots[i], digest) in template
        for i, digest in zip(page["nodes"], page["digests"])
    ]
    varying_chars = [0] * len(tree)
    for i, prose_chars, is_constant in zip(page["nodes"], page["prose"], constant_mask):
        varying_chars[i] += 0 if is_constant else prose_chars

    content_node = next(
        (i for i, slot in alignment.items() if wrapper and slot == wrapper.content), 0
    )
    subtree_chars = _subtree_char_counts(tree, varying_chars)
    if content_node == 0 or subtree_chars[content_node] == 0 < subtree_chars[0]:
        content_node = _find_content_node(tree, varying_chars)
    content_range = _subtree_range(tree, content_node)
    is_article = tree[content_node].tag == "article"
    lacks_headline = all(tree[i].tag != "h1" for i in content_range)

    for i, text, prose_chars, is_constant in zip(
        page["nodes"], page["texts"], page["prose"], constant_mask
    ):
        tag = tree[i].tag
        if i not in content_range:
            should_keep = (
                tag == "h1" and lacks_headline and i < content_node and not is_constant
            )
        elif is_constant:
            should_keep = tag == "h1" or (
                is_article and tag in FLOW_TAGS and wrapper.varying[slots[i]]
            )
        else:
            should_keep = prose_chars or tag in _PROSE_TAGS
        if should_keep and not tree[i].furniture:
            yield text
