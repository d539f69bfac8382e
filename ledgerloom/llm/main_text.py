"""Main text of web pages by wrappers learned per host.

Pages of one host come from few templates.  A page's markup is read as a stream of block
tags and text slots, in which repeats are folded into repeated groups.  The distinct
streams of a host are aligned one after the other: what only some of them have becomes an
optional group.  The result is a union-free regular expression, the host's wrapper, with a
slot for each part.  A page takes the earliest slot that fits each of its tokens, found in an
index of the wrapper, so varied pages take no longer than regular ones.  Texts that fill the same part are compared over all pages of the
host: template text is shared by many, content is on one page only.  The main part of a
page is where its varying text is; names such as "article" or "content" are a hint that
the varying text must bear out.  Menus, adverts, forms, notices and comments inside it go.
Only names decide for the only page of a host.

Streams are short and mostly equal, so they are counted per host before they are shuffled,
and every page takes part in learning.  A host with many different streams is learned in
several tasks, whose wrappers are then aligned with each other.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.textops import arrow_map, text_bytes
from ledgerloom.session import materialize

BROADCAST_BYTES = 64 << 20
WIDEST_REPEAT = 12
#: Different streams of a host that one task learns from.
STREAMS_A_TASK = 400
#: Share of a slot's different texts that must be on one page only for the slot to vary.
OWN_TEXTS = 0.5
#: Share of the varying text that an element with a main name, or any other container, must hold to be the main part.
NAMED_SHARE, MAIN_SHARE = 0.25, 0.8
HEADINGS = set("h1 h2 h3".split())
CONTAINERS = set("div section td center article main".split())

#: Tags that belong to the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
#: Elements whose content is never main text.
NOISE_TAGS = set("nav footer aside form button select option textarea noscript template iframe object svg dialog menu "
                 "figcaption head title".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out where a new element begins: what the new element closes, unless one of the
#: elements after it lies between.
_SCOPE = set("table td th caption button object template iframe html".split())
_PARAGRAPH_ENDS = ("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre search section summary table ul").split()
IMPLIED_ENDS = {name: [({"p"}, _SCOPE)] for name in _PARAGRAPH_ENDS}
for _names, _closed, _between in (
        ("li", "li", "ul ol menu dir"), ("dd dt", "dd dt", "dl"), ("option", "option", "select datalist"),
        ("optgroup", "option optgroup", "select"), ("td th", "td th caption", "tr table"), ("tr", "tr caption colgroup", "table"),
        ("thead tbody tfoot", "thead tbody tfoot caption colgroup", "table")):
    for _name in _names.split():
        IMPLIED_ENDS[_name] = [(set(_closed.split()), set(_between.split())), *IMPLIED_ENDS.get(_name, [])]
#: Elements that can stand in a page's head; any other one ends it.
HEAD_CONTENT = set("head title meta link base style script noscript template".split())
#: Elements whose end tag also closes what is open inside table cells and buttons.
_WIDE = _SCOPE | set("tr thead tbody tfoot body".split())
#: Elements that stay whatever their names are.
NEVER_NOISE = set("html body main article h1 h2 h3 h4 h5 h6".split()) | VOID
#: Whole names in class, id or role that mark such content; a name that only contains one of these words doesn't.
NOISE_NAMES = re.compile(
    r"(?i)(?:^|\s)(?:(?:ads?|advert\w*|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|recommendations|comments?|"
    r"replies|respond|disqus|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|"
    r"toolbar|tags|disclaimer|copyright|search)"
    r"(?:[_-](?:area|banner|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|notice|"
    r"overlay|posts|articles|stories|section|slot|thread|unit|widget|wrap|wrapper))*|site-header|site-footer|side-?bar-\w+)"
    r"(?=$|\s)")
MAIN_NAMES = re.compile(r"(?i)(?:^|\s)(?:main|main-content|content|post|entry|entry-content|post-content|article|"
                        r"article-body|story|body-text)(?:$|\s)")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tag(name: str, attributes: str) -> str | None:
    """The tag as a token: noise ends in -, main elements in +; None if inline."""
    named = [" ".join(m) for m in _NAMES.findall(attributes)] if attributes else []
    noise = name in NOISE_TAGS or name not in NEVER_NOISE and any(map(NOISE_NAMES.search, named))
    if name in INLINE and not noise:
        return None
    if noise:
        return f"{name}-"
    return f"{name}+" if name in ("article", "main") or any(map(MAIN_NAMES.search, named)) else name


def read_page(html: str) -> list[tuple[str, str]]:
    """Tokens of a page: (tag, "") and (".", text) with references decoded and white space joined.

    End tags that HTML lets a page leave out are added, so every element ends where a browser ends it.
    """
    tokens, text, at = [], [], 0
    opened, counts = [], Counter()  # open elements as (name, whether it is a token), and how many by name

    def flush():
        block = " ".join(unescape("".join(text)).split())
        if block:
            tokens.append((".", block))
        text.clear()

    def close(names: set[str], between) -> None:
        """End the innermost open element of these names, and all inside it, unless ``between`` holds for one of them."""
        if not any(counts[n] for n in names):
            return
        depth = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] in names or between(opened[k][0])), None)
        while depth is not None and opened[depth][0] in names:
            inner, shown = opened.pop()
            counts[inner] -= 1
            if shown:
                flush()
                tokens.append((f"/{inner}", ""))
            if len(opened) == depth:
                break

    for m in _MARKUP.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if m["end"]:
            if name not in INLINE:
                flush()
            close({name}, (lambda n: n not in INLINE) if name in INLINE else
                  (lambda n: False) if name in _WIDE else _SCOPE.__contains__)
        elif name:
            if counts["head"] and name not in HEAD_CONTENT:
                close({"head"}, lambda n: False)
            for closed, between in IMPLIED_ENDS.get(name, ()):
                close(closed, between.__contains__)
            tag = None if name in INLINE & VOID else _tag(name, m["attributes"])
            if tag:
                flush()
                tokens.append((tag, ""))
            elif name == "br":
                text.append(" ")
            if name not in VOID:
                opened.append((name, tag is not None))
                counts[name] += 1
    text.append(html[at:])
    flush()
    return tokens + [(f"/{name}", "") for name, shown in reversed(opened) if shown]


def fold_repeats(tokens: list) -> list:
    """Runs of equal neighbouring groups become one repeated group, a tuple of tokens."""
    for width in range(1, WIDEST_REPEAT + 1):
        out, at = [], 0
        while at < len(tokens):
            group = tokens[at:at + width]
            end = at + width
            while tokens[end:end + width] == group:
                end += width
            if end > at + width and not any(isinstance(t, tuple) for t in group):
                out.append(tuple(group))
                at = end
            else:
                out.append(tokens[at])
                at += 1
        tokens = out
    return tokens


def _fold_known(tokens: list, groups: set) -> list:
    """Also fold single occurrences of groups that repeat elsewhere."""
    for group in sorted(groups, key=len, reverse=True):
        out, at = [], 0
        while at < len(tokens):
            if tuple(tokens[at:at + len(group)]) == group:
                if not (out and out[-1] == group):
                    out.append(group)
                at += len(group)
            else:
                if not (out and out[-1] == tokens[at] == group):
                    out.append(tokens[at])
                at += 1
        tokens = out
    return tokens


def _matched(a: list[tuple], b: list[tuple]):
    return SequenceMatcher(None, [p for p, _ in a], [p for p, _ in b], autojunk=False).get_opcodes()


def _fold_wrapper(wrapper: list[tuple], groups: set) -> list[tuple]:
    """The wrapper with single occurrences of the groups folded; parts that change are no longer optional."""
    folded = [(p, False) for p in _fold_known([p for p, _ in wrapper], groups)]
    return [(p, kind == "equal" and wrapper[c + k][1])
            for kind, a, b, c, _ in _matched(folded, wrapper) for k, (p, _) in enumerate(folded[a:b])]


def align(wrapper: list[tuple], other: list[tuple]) -> list[tuple]:
    """One wrapper, a list of (part, optional), that matches whatever either of two matches."""
    groups = {p for p, _ in wrapper + other if isinstance(p, tuple)}
    wrapper, other = (_fold_wrapper(w, groups) for w in (wrapper, other))
    out = []
    for kind, a, b, c, d in _matched(wrapper, other):
        if kind == "equal":
            out += [(p, o or also) for (p, o), (_, also) in zip(wrapper[a:b], other[c:d])]
        else:
            out += [(p, True) for p, _ in wrapper[a:b] + other[c:d]]
    return out


def written(wrapper: list[tuple]) -> str:
    """A wrapper as text: parts by blanks, optional ones after a ?, repeated groups after a *."""
    return " ".join("?" * optional + ("*" + "|".join(part) if isinstance(part, tuple) else part) for part, optional in wrapper)


def parsed(text: str) -> list[tuple]:
    """A wrapper from its text."""
    parts = [(p.lstrip("?"), p.startswith("?")) for p in text.split(" ") if p]
    return [(tuple(p[1:].split("|")) if p.startswith("*") else p, optional) for p, optional in parts]


class Slots:
    """Finds the part of a wrapper that each token of a page fills.

    Any part may be missing and a repeated group may begin anew after any of its tokens, so
    the earliest place that fits a token leaves the most room for the rest: no choice is ever
    taken back, and a page that fits the wrapper at all is found to fit.
    """

    def __init__(self, wrapper: list[tuple]):
        self._part, self._group, self._places = [], [], defaultdict(list)
        for k, (part, _) in enumerate(wrapper):
            start = len(self._part)
            for token in part if isinstance(part, tuple) else (part,):
                self._places[token].append(len(self._part))
                self._part.append(k)
                self._group.append(start if isinstance(part, tuple) else None)

    def fill(self, tokens: list[str]) -> list[int] | None:
        """The part of each token, or None if they don't fit."""
        filled, at = [], -1
        for token in tokens:
            places = self._places.get(token, ())
            after = bisect_right(places, at)
            following = places[after] if after < len(places) else None
            if at >= 0 and self._group[at] is not None and (following is None or self._part[following] != self._part[at]):
                again = bisect_left(places, self._group[at])
                if again < after:
                    following = places[again]
            if following is None:
                return None
            at = following
            filled.append(self._part[at])
        return filled


def _element_ends(tags: list[str]) -> dict[int, int]:
    """For each opening tag the place after its closing tag; elements without content end at once."""
    ends, open_ = {}, defaultdict(list)
    for k, tag in enumerate(tags):
        if tag.startswith("/"):
            ends[open_[tag[1:]].pop()] = k + 1
        elif tag != ".":
            ends[k] = k + 1
            open_[tag.rstrip("+-")].append(k)
    return ends


@functools.lru_cache(maxsize=1024)
def _slots(wrapper: str) -> Slots:
    return Slots(parsed(wrapper))


def text_slots(tags: list[str], wrapper: str | None) -> dict[int, int]:
    """For each text of a page the part of the wrapper that it fills; empty if the wrapper doesn't match."""
    filled = _slots(wrapper).fill(tags) if wrapper else None
    return {k: part for k, part in enumerate(filled or ()) if tags[k] == "."}


def _without_noise(tags: list[str], ends: dict[int, int], at: int, end: int) -> list[int]:
    """Places of the texts between two places that are in no noise element."""
    places = []
    while at < end:
        if tags[at].endswith("-"):
            at = ends[at]
            continue
        if tags[at] == ".":
            places.append(at)
        at += 1
    return places


def _main_part(tags: list[str], ends: dict[int, int], weights: dict[int, float]) -> tuple[int, int]:
    """Where the main text begins and ends; ``weights`` has the usual length of each text whose slot varies."""
    named = [(k, ends[k]) for k, t in enumerate(tags) if t.endswith("+")]
    held = [0.0]
    for k in range(len(tags)):
        held.append(held[-1] + weights.get(k, 0.0))
    if not held[-1]:
        return named[0] if named else (0, len(tags))

    def share(part):
        return (held[part[1]] - held[part[0]]) / held[-1]

    likely = max(named, key=share, default=None)
    if likely and share(likely) >= NAMED_SHARE:
        return likely
    title = next((k for k in sorted(weights) if tags[k - 1] in HEADINGS), None)
    whole = [(k, e) for k, e in ends.items() if tags[k].rstrip("+") in CONTAINERS and share((k, e)) >= MAIN_SHARE
             and (title is None or k < title < e)]
    at, end = min(whole, key=lambda part: part[1] - part[0], default=(0, len(tags)))
    inside = [k for k in weights if at <= k < end]
    return min(inside), max(inside) + 1


def main_text(html: str, wrapper: str | None = None, lengths: dict[int, float] | None = None) -> str:
    """Blocks of the page's main part, joined by blank lines, without the noise inside it.

    ``lengths`` has the mean length of the texts in each slot of the wrapper whose text varies.
    """
    tokens = read_page(html)
    tags = [t for t, _ in tokens]
    ends = _element_ends(tags)
    weights = {}
    if lengths:
        slots = text_slots(tags, wrapper)
        weights = {k: lengths[slots[k]] for k in _without_noise(tags, ends, 0, len(tags)) if slots.get(k) in lengths}
    return "\n\n".join(tokens[k][1] for k in _without_noise(tags, ends, *_main_part(tags, ends, weights)))


def _slot_texts(batch: pa.RecordBatch) -> dict:
    """Every different text of each slot of each page, as hashes."""
    columns = {"host": [], "page": [], "slot": [], "words": [], "size": []}
    for host, wrapper, raw in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist(),
                                  text_bytes(batch.column("html"))):
        tokens = read_page(raw.decode("utf-8", "replace"))
        page = _hash(raw)
        texts = {(slot, _hash(tokens[k][1].encode("utf-8", "replace"))): len(tokens[k][1])
                 for k, slot in text_slots([t for t, _ in tokens], wrapper).items()}
        for (slot, words), size in texts.items():
            for name, value in zip(columns, (host, page, slot, words, size)):
                columns[name].append(value)
    return columns


def _hash(raw: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)


def varying_slots(hosted: DataFrame) -> DataFrame:
    """Per host the slots whose text is mostly on one page only, with the mean length of their texts.

    Exact copies count as one page.  A host with a single page has no evidence and no row.
    """
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("slot", pa.int32()), ("words", pa.int64()),
                        ("size", pa.int32())])
    texts = (hosted.mapInArrow(arrow_map(_slot_texts, schema), "host string, page long, slot int, words long, size int")
             .groupBy("host", "slot", "words").agg(F.min("page").alias("first"), F.max("page").alias("last"),
                                                   F.first("size").alias("size")))
    own = (F.col("first") == F.col("last")).cast("int")
    slots = texts.groupBy("host", "slot").agg(F.avg(own).alias("own"), F.avg("size").alias("size"),
                                              F.min("first").alias("first"), F.max("last").alias("last"))
    varies = F.when(F.col("own") >= OWN_TEXTS, F.struct("slot", "size"))
    return (slots.groupBy("host").agg(F.collect_list(varies).alias("varying"), F.min("first").alias("first"),
                                      F.max("last").alias("last"))
            .where("first < last").select("host", "varying"))


def _streams(batch: pa.RecordBatch) -> dict:
    folded = [fold_repeats([t for t, _ in read_page(raw.decode("utf-8", "replace"))])
              for raw in text_bytes(batch.column("html"))]
    return {"host": batch.column("host"), "stream": [written([(p, False) for p in f]) for f in folded]}


def learn_wrapper(streams: Iterable[str]) -> str:
    """One wrapper that all streams, or wrappers, fit."""
    wrapper, slots = None, None
    for stream in map(parsed, streams):
        if wrapper is None:
            wrapper = stream
        elif slots.fill([t for p, _ in stream for t in (p if isinstance(p, tuple) else [p])]) is None:
            wrapper = align(wrapper, stream)
        else:
            continue
        slots = Slots(wrapper)
    return written(wrapper or [])


def _learn(batches):
    """Wrapper of each group of streams, which come sorted by host, bucket and falling frequency."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("host", "bucket", "stream")))

    schema = pa.schema([("host", pa.string()), ("wrapper", pa.string())])
    for (host, _), group in itertools.groupby(rows(), key=lambda row: row[:2]):
        yield pa.RecordBatch.from_pylist([{"host": host, "wrapper": learn_wrapper(row[2] for row in group)}], schema=schema)


def learned_wrappers(streams: DataFrame) -> DataFrame:
    """The wrapper of every host from its different streams (host, stream, count)."""
    sizes = streams.groupBy("host").agg(F.ceil(F.count("*") / STREAMS_A_TASK).cast("int").alias("buckets"))
    dealt = streams.join(sizes, "host").withColumn("bucket", F.pmod(F.xxhash64("stream"), "buckets").cast("int"))

    def learn(rows: DataFrame) -> DataFrame:
        return (rows.repartition("host", "bucket").sortWithinPartitions("host", "bucket", F.desc("count"), "stream")
                .select("host", "bucket", "stream").mapInArrow(_learn, "host string, wrapper string"))

    parts = materialize(learn(dealt), "wrappers")
    return learn(parts.select("host", F.lit(0).alias("bucket"), F.col("wrapper").alias("stream"), F.lit(1).alias("count")))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Null, empty and text-free pages give an empty text; a null url counts as a host of
    its own.  Repeated pages give repeated rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    schema = pa.schema([("host", pa.string()), ("stream", pa.string())])
    streams = (hosted.select("host", "html").mapInArrow(arrow_map(_streams, schema), "host string, stream string")
               .groupBy("host", "stream").count())
    wrappers = materialize(learned_wrappers(materialize(streams, "streams")), "wrappers")
    slots = materialize(varying_slots(_with_host_table(hosted.select("host", "html"), wrappers, F.length("wrapper"))), "slots")
    known = wrappers.join(slots, "host", "left")
    matched = _with_host_table(hosted, known, F.length("wrapper") + 12 * F.size(F.coalesce("varying", F.array())))
    schema_out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batch: pa.RecordBatch) -> dict:
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": [main_text(raw.decode("utf-8", "replace"), wrapper, {v["slot"]: v["size"] for v in varying or ()})
                         for raw, wrapper, varying in zip(text_bytes(batch.column("html")), batch.column("wrapper").to_pylist(),
                                                          batch.column("varying").to_pylist())]}

    return (matched.select(F.col("page_id").cast("long"), "url", "html", "wrapper", "varying")
            .mapInArrow(arrow_map(extract, schema_out), "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def _with_host_table(hosted: DataFrame, known: DataFrame, row_bytes: Column) -> DataFrame:
    """The pages with what is known of their hosts, which is broadcast if small."""
    size = known.agg(F.coalesce(F.sum(row_bytes + F.length("host")), F.lit(0))).first()[0]
    return hosted.join(F.broadcast(known) if size <= BROADCAST_BYTES else known, "host", "left")


def pages_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return page_texts(spark.read.parquet(f"{source_dir}/pages.parquet"))
