from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import table, words_of
from tests.support import assert_same_rows
from wardflow.llm.jobs import packed_sequences, read_table
from wardflow.llm.packing import best_fit, pack_documents

ITEM_SCHEMA = "doc_id long, size long, source string, cluster long"


def reference_best_fit(chunks, capacity, max_sources):
    bins = []
    for length, source, cluster in chunks:
        candidates = [
            (capacity - sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + length <= capacity
            and len({chunk[1] for chunk in bin_chunks} | {source}) <= max_sources
            and (cluster is None or cluster not in {chunk[2] for chunk in bin_chunks})
        ]
        remaining_capacity, bin_id = min(candidates, default=(capacity, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_id].append((length, source, cluster))
        yield bin_id, capacity - remaining_capacity


def assert_valid_sequences(chunks, capacity, max_sources):
    sequences = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.length), key=lambda chunk: chunk.offset
    ):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        clusters = [chunk.cluster for chunk in sequence if chunk.cluster is not None]
        assert (
            len(clusters) == len(set(clusters))
            and len({chunk.source for chunk in sequence}) <= max_sources
        )
    return sequences


@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from("abc"),
            st.sampled_from([None, 1, 2, 3, 4]),
        ),
        min_size=1,
    )
)
def test_best_fit_selects_tightest_compatible_bin(chunks):
    assert list(best_fit(*zip(*chunks, strict=True), 12, 2)) == list(
        reference_best_fit(chunks, 12, 2)
    )


def test_sample_corpus_is_fully_packed_with_high_fill_rate(spark, sample_dir):
    chunks = packed_sequences(spark, sample_dir).collect()
    packed_word_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == packed_word_counts[chunk.doc_id]
        packed_word_counts[chunk.doc_id] += chunk.length
    docs = read_table(spark, sample_dir, "documents").collect()
    assert packed_word_counts == {doc.doc_id: len(words_of(doc.text)) for doc in docs}
    assert (
        packed_word_counts.total()
        / (2048 * len(assert_valid_sequences(chunks, 2048, 4)))
        > 0.97
    )


def test_skewed_source_and_cluster_are_spread_across_shards(spark):
    rows = [
        (i, 1 + i * 7 % 40, "hot" if i % 2 else f"s{i % 9}", i if i % 3 else 0)
        for i in range(900)
    ]
    packed_dfs = [
        pack_documents(
            table(spark, rows, ITEM_SCHEMA).repartition(num_partitions),
            64,
            2,
            shard_pieces=100,
        )
        for num_partitions in (1, 5)
    ]
    assert_same_rows(*packed_dfs)
    chunks = packed_dfs[0].collect()
    assert_valid_sequences(chunks, 64, 2)
    assert (
        len(chunks) == 900
        and max(Counter(chunk.sequence_id % 9 for chunk in chunks).values()) < 150
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, None, 2),
        (None, 3, None, None),
        (None, 3, None, None),
        (4, 25, "a", 4),
    ]
    rows += [(5, 2, "a", 5)] * 3
    docs_df = table(spark, rows, ITEM_SCHEMA).withColumns(
        dict.fromkeys(["start", "length", "shard", "repeat"], lit("x"))
    )
    chunks = pack_documents(docs_df, 10).collect()
    assert_valid_sequences(chunks, 10, 4)
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 0, 0, 3),
        (None, 1, 0, 3),
        (4, 0, 0, 10),
        (4, 0, 10, 10),
    ]
    assert_same_rows(
        [chunk[:4] for chunk in chunks],
        [*expected, (4, 0, 20, 5), *((5, i, 0, 2) for i in range(3))],
    )
    assert {chunk.doc_id for chunk in chunks if chunk.sequence_id is None} == {1, 2}
    assert pack_documents(table(spark, [], ITEM_SCHEMA)).count() == 0
