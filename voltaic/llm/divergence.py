"""How far the sources of a language differ in their words, and which words set a source apart.

Every source of a language, and the language as a whole, spreads a billion parts over the terms that are kept, one
occurrence added to each so that none has nothing.  The divergence of a source from another is the sum over all terms of
``(p - q) ** 2 // q``.

That is a product of a sparse matrix of sources by terms with its own transpose, and it is worked out row by row.  The
index holds for each term the sources that use it.  A source walks through its terms and adds what each contributes to
a dense row with one cell per other source, so no pair of postings is ever written out.  Terms that one or both sources
lack aren't visited: every cell starts from their contribution, which depends only on how often the other one uses
them, and the visit corrects it.  Tasks do this for their parts of the index, and the rows are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import documents, staged
from voltaic.llm.terms import term_splitter

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
TERMS_AT_ONCE = 500_000  # counters that a task holds before it hands them on


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``, counted ahead within each task; a term can have several rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = term_splitter(digits=False)
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, texts) in counts.items():
                n = len(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(times), pa.binary()),
                     pa.array(list(times.values()), pa.int64()), pa.array([texts[t] for t in times], pa.int64())],
                    ["lang", "source", "term", "count", "docs"])

        for batch in batches:
            for *group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                times, texts = counts[tuple(group)]
                found, before = split(text.as_py()), len(times)
                times.update(found)
                texts.update(set(found))
                held += len(times) - before
                if held > TERMS_AT_ONCE:
                    yield from rows()
                    counts.clear()
                    held = 0
        yield from rows()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(counted, "lang string, source string, term binary, count long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def term_index(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, sources, counts`` of the terms in at least ``least`` documents of the language, by language within each part."""
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    postings = by_source.groupBy("lang", "term").agg(  # one per source at most
        F.collect_list(F.struct("source", "count")).alias("held"), F.sum("docs").alias("docs"))
    return postings.where(F.col("docs") >= least).select(
        "lang", "term", F.col("held.source").alias("sources"), F.col("held.count").alias("counts")).sortWithinPartitions("lang")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10 ** 9 * (count + 1) / total)``, three digits at a time, which 64 bits hold at any corpus size."""
    rest, parts = count + 1, 0
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        parts = parts * 1000 + whole
    return parts + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_rows(source: np.ndarray, p: np.ndarray, starts: np.ndarray, none: np.ndarray) -> np.ndarray:
    """Divergence of each source (row) from each other (column) over the terms of an index.

    Entry ``i`` says that ``source[i]`` has ``p[i]`` parts of a term; the entries of a term lie side by side, from
    ``starts`` on.  ``none[s]`` is what source ``s`` has of a term that it lacks.
    """
    n, sizes = len(none), np.diff(starts)
    term = np.repeat(np.arange(len(sizes)), sizes)
    used = np.bincount(source, minlength=n)
    kinds, times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
    found = np.zeros((n, n), np.int64)
    by_source = np.split(np.argsort(source, kind="stable"), np.cumsum(used)[:-1])
    for s, own in enumerate(by_source):
        row = (len(sizes) - used[s] - used) * distance(none[s], none)
        np.add.at(row, kinds[0], times * distance(none[s], kinds[1]))  # terms that only the other one has
        for parts, n_terms in zip(*np.unique(p[own], return_counts=True)):
            row += n_terms * distance(parts, none)  # terms that only this one has
        width = sizes[term[own]]
        met = np.repeat(starts[term[own]] - np.cumsum(width) + width, width) + np.arange(width.sum())
        mine, peer, theirs = np.repeat(p[own], width), source[met], p[met]
        np.add.at(row, peer, distance(mine, theirs) - distance(mine, none[peer]) - distance(none[s], theirs) + distance(none[s], none[peer]))
        found[s] = row
    return found


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence between all sources of each language, and the ``top`` terms that each source uses more than its language.

    Reads ``docs(text, lang, source)``; nulls count as empty text.  Terms in fewer than ``least`` documents of the language
    don't count.  Returns ``lang, source, part, item, value, rank``: in part ``pair`` the item is another source, in part
    ``term`` a term.  Repeated rows count as often as they occur, a source without terms is compared like any other, and
    an empty table gives no rows.

    A table of all pairs of sources is the result, so what every task holds of each source is small beside it.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = staged(docs.select("lang", "source").distinct())
    index = staged(term_index(docs, least))
    sizes = index.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).groupBy("lang", F.col("e.sources").alias("source")).agg(
        F.sum("e.counts").alias("n"))
    terms = dict(map(tuple, index.groupBy("lang").count().collect()))
    langs: dict[str, tuple[list[str], list[int]]] = {}
    for lang, source, n in groups.join(sizes, ["lang", "source"], "left").orderBy("lang", "source").collect():
        names, totals = langs.setdefault(lang, ([], []))
        names.append(source)
        totals.append((n or 0) + terms.get(lang, 0))
    shared = docs.sparkSession.sparkContext.broadcast((langs, terms))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, terms = shared.value
        pairs: dict[str, np.ndarray] = {}

        def rows(lang: str, part: str, source: np.ndarray, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
            names = pa.array(langs[lang][0], pa.string())
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), names.take(pa.array(source)),
                                               pa.array([part] * len(value), pa.string()), item, pa.array(value)],
                                              ["lang", "source", "part", "item", "value"])

        for batch in batches:
            ends = pc.run_end_encode(batch.column(0)).run_ends.to_pylist()
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                lang = part.column(0)[0].as_py()
                names, totals = langs[lang][0], np.array(langs[lang][1], np.int64)
                number = pa.array(names, pa.string())
                source = pc.index_in(part.column(2).flatten(), number).to_numpy().astype(np.int64)
                counts = part.column(3).flatten().to_numpy()
                starts = np.concatenate([[0], np.cumsum(part.column(2).value_lengths().to_numpy())])
                p = share(counts, totals[source])
                found = source_rows(source, p, starts, share(np.zeros(len(names), np.int64), totals))
                pairs[lang] = pairs.get(lang, 0) + found
                overall = share(np.add.reduceat(counts, starts[:-1]), np.int64(totals.sum() - (len(names) - 1) * terms[lang]))
                term = np.repeat(np.arange(part.num_rows), np.diff(starts))
                above = np.flatnonzero(p > overall[term])
                value = distance(p[above], overall[term[above]])
                place = np.argsort(pc.sort_indices(part.column(1)).to_numpy())  # of each term by its text
                order = np.lexsort((place[term[above]], -value, source[above]))
                nth = np.arange(len(order)) - np.searchsorted(source[above][order], source[above][order])
                best = order[nth < top]
                yield rows(lang, "term", source[above][best], part.column(1).take(pa.array(term[above][best])), value[best])
        for lang, found in pairs.items():
            names = pa.array(langs[lang][0], pa.string())
            row, column = np.nonzero(~np.eye(len(found), dtype=bool))
            yield rows(lang, "pair", row, names.take(pa.array(column)), found[row, column])

    found = staged(index.mapInArrow(compared, "lang string, source string, part string, item string, value long"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = found.where("part = 'pair'").union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).union(best)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of each language over all documents."""
    return compare_sources(documents(spark, data_dir))
