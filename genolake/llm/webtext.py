"""Main text of web pages by wrappers inferred for each host.

Pages of a host come from the same templates. Their token streams are aligned one after
the other into a wrapper, a regular expression without alternatives: texts that stay the same
are part of the template, differing ones become slots, tokens that some pages lack become optional
groups, and runs of equal groups become repeated ones. The wrapper tells which region of the
host's pages holds the article, and that region's text is taken from every page.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved
from genolake.llm.urls import host
from genolake.operators.sizing import broadcast_if_small

# Bytes up to which the hosts' main regions are broadcast to the pages.
REGION_BROADCAST_BYTES = 64 << 20
# Longest group of tokens that is recognised as repeated.
GROUP_TOKENS = 6
# On sites with a single page, regions with a smaller share of the largest one's text are strays.
STRAY_SHARE = 0.05

# Elements that never hold article text.
ASIDE_TAGS = frozenset("aside button datalist dialog footer head header iframe label menu nav noscript select svg template textarea".split())
# Words in class, id or role of elements around an article. They are only a hint: pages are
# also styled by them ("no-sidebar"), so the host's wrapper may show that such an element
# belongs to the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that hold the article whatever their class says.
WHOLE_TAGS = frozenset("article body html main".split())
# Elements inside a line of text; all others end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements without an end tag, and those that the next block ends.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPEN_ENDED = frozenset("dd dt li option p td th tr".split())
# Elements by which a page is divided.
REGION_TAGS = ASIDE_TAGS | frozenset("article body div form html main section table ul ol dl".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*+)>"""
    r"|[^<]++|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _events(page: str) -> Iterator[tuple[str, str, bool]]:
    """(region path, text or tag, is text) of a page without its ASIDE_TAGS. Elements marked
    by ASIDE_WORDS have a ``!`` and these words after their name in the path. So do forms, because
    some sites wrap the whole page in one."""
    stack: list[tuple[str, str, bool]] = []  # tag, path, aside
    for found in _TOKEN.finditer(page):
        close, tag, attributes = (found[2], found[3], found[4]) if found[3] else (found[5], found[6], found[7])
        path, aside = (stack[-1][1], stack[-1][2]) if stack else ("", False)
        if not tag:
            if found[0][:2] not in ("<!", "<?") and not found[1] and not aside:
                yield path, found[0], True
            continue
        tag = tag.lower()
        if tag not in INLINE_TAGS and stack and stack[-1][0] in OPEN_ENDED and (not close or tag != stack[-1][0]):
            stack.pop()
            path, aside = (stack[-1][1], stack[-1][2]) if stack else ("", False)
        if close:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    del stack[at:]
                    break
        else:
            words = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m).lower())}
            marked = "" if tag in WHOLE_TAGS else "+".join(sorted(ASIDE_WORDS & words | {"form"} & {tag}))
            if tag not in VOID_TAGS and (tag in REGION_TAGS or marked or tag == "h1"):
                stack.append((tag, f"{path}/{tag}{marked and '!' + marked}", aside or tag in ASIDE_TAGS))
                path, aside = stack[-1][1], stack[-1][2]
        if not aside and tag not in INLINE_TAGS:
            yield path, f"{close}{tag}", False


def _marked(path: str) -> list[str]:
    """Paths of the marked elements around and at ``path``, the outermost first."""
    return [path[:at.end()] for at in re.finditer(r"![^/]*", path)]


def blocks(page: str, parts: frozenset[str] | None = None) -> list[tuple[str, str]]:
    """(region path, text) of the blocks outside of menus and the like, in page order. Marked
    elements are left out unless their paths are in ``parts``; without it all are taken."""
    out: list[tuple[str, str]] = []
    held: list[str] = []
    at = ""
    for path, value, is_text in _events(page):
        if parts is not None and "!" in path and not parts.issuperset(_marked(path)):
            continue
        if held and (not is_text or path != at):
            out.append((at, " ".join(entities.unescape("".join(held)).split())))
            held = []
        if is_text:
            held.append(value)
            at = path
    if held:
        out.append((at, " ".join(entities.unescape("".join(held)).split())))
    return [b for b in out if b[1]]


def _folded(tokens: list[list]) -> list[list]:
    """A wrapper with runs of equal groups of tokens as one repeated group."""
    out: list[list] = []
    for token in tokens:
        out.append(token)
        for n in range(1, GROUP_TOKENS + 1):
            if len(out) >= 2 * n and [t[0] for t in out[-n:]] == [t[0] for t in out[-2 * n:-n]]:
                for kept, again in zip(out[-2 * n:-n], out[-n:], strict=True):
                    kept[1:] = kept[1] and again[1], True, kept[3] + again[3], max(kept[4], again[4])
                del out[-n:]
                break
    return out


def _fixed_name(path: str, text: str) -> str:
    return f"{path}={blake2b(text.encode(), digest_size=8).hexdigest()}"


def _path(token: list) -> str:
    return re.split("[#=]", token[0])[0]


def page_wrapper(page: str) -> list[list]:
    """Tokens (name, optional, repeated, characters of text, pages) of one page. A text is named
    by its region and its digest, a slot by its region and ``#``."""
    return _folded([[_fixed_name(path, text), False, False, len(text), 1] for path, text in blocks(page)])


def _merged(one: list[list], other: list[list], differing) -> list[list]:
    """Two token lists side by side; ``differing`` joins what lies between equal names."""
    out: list[list] = []
    matcher = SequenceMatcher(None, [t[0] for t in one], [t[0] for t in other], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2], x[3] + y[3], x[4] + y[4]] for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            out += differing(one[a:b], other[c:d])
    return out


def aligned(wrapper: list[list], other: list[list]) -> list[list]:
    """The wrapper that both match: equal texts stay, texts between them become slots, and
    what only one has becomes optional."""

    def slots(tokens: list[list]) -> list[list]:
        return _folded([[f"{_path(t)}#", *t[1:]] for t in tokens])

    def optional(*sides: list[list]) -> list[list]:
        return [[t[0], True, *t[2:]] for side in sides for t in side]

    return _folded(_merged(wrapper, other, lambda x, y: _merged(slots(x), slots(y), optional)))


def template_texts(wrapper: list[list]) -> frozenset[str]:
    """Names of texts that all of a host's pages share, if any text differs between them."""
    fixed = frozenset(t[0] for t in wrapper if "=" in t[0] and not t[1] and t[4] > 1)
    return fixed if len(fixed) < len({t[0] for t in wrapper}) else frozenset()


def article_parts(wrapper: list[list]) -> frozenset[str]:
    """Paths of marked elements that hold the article or a part of it: those with the main
    heading inside an ``article`` or ``main`` element and, on hosts where no such element
    stands outside of marked ones, those with one or with most of the text."""
    sizes: dict[str, int] = {}
    fixed = template_texts(wrapper)
    for token in wrapper:
        for path in {*_marked(_path(token)), ""}:
            sizes[path] = sizes.get(path, 0) + (token[0] not in fixed) * token[3]
    paths = {_path(t) for t in wrapper}
    whole = re.compile(r"/(article|main)(/|$)")
    clear = any(whole.search(p.split("!")[0]) for p in paths)

    def holds(part: str) -> bool:
        below = [p[len(part):] for p in paths if f"{p}/".startswith(f"{part}/")]
        if clear:
            return bool(whole.search(part)) and any("/h1" in p for p in below)
        return any(whole.search(p) for p in below) or 2 * sizes[part] > sizes[""]

    return frozenset(p for p in sizes if p and holds(p))


def main_region(wrapper: list[list]) -> str:
    """Where the article is: the path of its region, those of marked elements that belong to it and
    the names of template texts to leave out, with spaces between.

    The region is an ``article`` or ``main`` element if the wrapper has one with text, and all of its
    text counts. Else it is the smallest one around all texts that differ between pages."""
    held, fixed = article_parts(wrapper), template_texts(wrapper)
    sizes: dict[str, int] = {}
    for token in wrapper:
        if held.issuperset(_marked(_path(token))):
            sizes[_path(token)] = sizes.get(_path(token), 0) + (token[0] not in fixed) * token[3]
    for tag in ("article", "main"):
        named = {p[:at.end(1)] for p in sizes if (at := re.search(f"(/{tag})(/|$)", p))}
        if named:
            return " ".join([max(sorted(named), key=lambda p: sum(n for q, n in sizes.items() if q.startswith(p))), *sorted(held)])
    # A page alone does not show what differs: there, stray texts don't widen the region.
    least = STRAY_SHARE * max(sizes.values(), default=0) if all(t[4] == 1 for t in wrapper) else 0
    varying = [p.split("/") for p, n in sizes.items() if n > least or n and p.endswith("/h1")]
    return " ".join(["/".join(commonprefix(varying)), *sorted(held), *sorted(fixed)])


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host of a partition, from pages (host, html) or wrappers (host, json)."""
    found: dict[str, list[list]] = {}
    for batch in batches:
        raw = batch.schema.names[1] == "html"
        for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            new = page_wrapper(value.as_py() or "") if raw else json.loads(value.as_py())
            found[name] = aligned(found[name], new) if name in found else new
    rows = [(name, json.dumps(tokens), main_region(tokens)) for name, tokens in found.items()]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "wrapper", "region"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, region) from pages (host, html), the region as in ``main_region``. Each input partition aligns its own
    pages first, so a host with very many pages sends one wrapper per partition."""
    schema = "host string, wrapper string, region string"
    local = pages.select("host", "html").mapInArrow(_wrappers, schema)
    return local.select("host", "wrapper").repartition("host").mapInArrow(_wrappers, schema)


def region_text(page: str, region: str) -> str:
    """Text of a page's blocks in ``region`` (see ``main_region``), or of all its blocks if the
    region has none."""
    region, *names = region.split(" ")
    fixed = {n for n in names if "=" in n}
    found = blocks(page, frozenset(names) - fixed)
    if fixed:
        found = [(path, text) for path, text in found if _fixed_name(path, text) not in fixed]
    inside = [text for path, text in found if path == region or path.startswith(region + "/")]
    return " ".join(inside or [text for _, text in found])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text.

    The text is that of the host's main region without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments. White space inside a block is
    one space, and so is what separates blocks. Null and empty pages have an empty text;
    pages whose url has no host share a wrapper. Repeated rows are returned as often as given.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    regions = saved(host_wrappers(rows), "wrappers").select("host", "region")
    joined = rows.join(broadcast_if_small(regions, REGION_BROADCAST_BYTES), "host")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [region_text(page.as_py(), region) for page, region in zip(batch.column(2), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return saved(joined.select("page_id", "url", "html", "region").mapInArrow(extracted, f"page_id {kind}, url string, text string"), "web-texts")
