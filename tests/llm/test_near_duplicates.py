import random
from itertools import combinations

import pyarrow as pa
import pytest

from buyerlens.llm import group_links, queries
from buyerlens.llm.minhash import MinHash
from buyerlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from buyerlens.llm.star_components import find_connected_components
from buyerlens.llm.statements import DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_same_rows, get_data_folder, rows, table


def groups_of(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def find_near_duplicates_brute_force(records):
    texts = [split_words(lower_ascii(text)) for _, text in records]
    sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in texts
    ]
    pairs = combinations(enumerate(sets), 2)
    groups = groups_of(
        range(len(sets)),
        [(i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)],
    )
    for row, (doc_id, _) in enumerate(records):
        smallest = min(
            {records[other][0] for other in groups[row]} - {None}, default=None
        )
        yield doc_id, len(sets[row]), smallest, smallest == doc_id


def apply_random_edits(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"edit{seed}"
    return " ".join(words)


def test_stars_name_the_smallest_node_of_chains_hubs_and_random_graphs(spark):
    draw = random.Random(0)
    chain = draw.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((300, n) for n in range(200, 400)), (500, 500)]
    edges += [
        (draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(120)
    ]
    groups = groups_of({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(
        find_connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_signatures_agree_as_often_as_the_sets_overlap():
    texts = [
        " ".join(generate_text(seed, 104).split()[:length])
        for seed in range(400)
        for length in (104, 79)
    ]
    signatures = (
        MinHash()
        .sketch(pa.array(texts))
        .field("signature")
        .values.to_numpy()
        .reshape(400, 2, -1)
    )
    shares = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert shares.mean() == pytest.approx(
        0.75, abs=0.01
    ) and shares.std() == pytest.approx(0.038, abs=0.006)


def test_odd_rows_chains_and_the_exact_threshold(spark):
    words = generate_text(1, 104).split()
    long = generate_text(2, 400).split()
    records = make_edge_case_rows() + [
        (20, " ".join(words)),
        (21, " ".join(words[:79])),
        (22, " ".join(words[26:])),
    ]
    records += [(90 - i, " ".join(long[10 * i : 10 * i + 100])) for i in range(30)]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, records)).drop("row_key"),
        find_near_duplicates_brute_force(records),
    )


def test_no_link_is_lost_when_groups_exceed_their_tiles(spark):
    base = generate_text(3, 150)
    quote = generate_text(4, 60)
    strays = [apply_random_edits(base, seed, 6) for seed in range(25)]
    texts = [
        base,
        *strays,
        *(
            apply_random_edits(stray, 100 + seed, 1)
            for seed, stray in enumerate(strays)
        ),
    ]
    texts += [
        apply_random_edits(base, seed, 2 + seed % 4) for seed in range(200, 300)
    ] + [base] * 50
    texts += [
        f"{quote} {generate_text(seed // 2, 50)} {seed}" for seed in range(400, 520)
    ]
    records = list(enumerate(random.Random(0).sample(texts, len(texts))))
    found = find_near_duplicate_groups(
        create_documents_df(spark, records), tile_signatures=8, tile_bytes=10_000
    )
    assert_same_rows(found.drop("row_key"), find_near_duplicates_brute_force(records))


def test_pages_of_one_template_are_not_all_compared_and_lose_no_link(
    spark, monkeypatch
):
    template = generate_text(5, 104)
    texts = [
        f"{template} {' '.join(f'own{page}x{i}' for i in range(20))}"
        for page in range(400)
    ]
    texts += [f"{text} more" for text in texts[:3]]
    # 105 of 140 shingles: right at the threshold, with a page that could only be the larger end of a link.
    texts += [" ".join([*texts[3].split()[:109], *(f"other{i}" for i in range(20))])]
    records, compared = list(enumerate(texts)), []
    connect = group_links._connect_tiles

    def counting(members, contents, compare):
        if compare.__name__ == "compare_texts":
            compared.append(members.count())
        return connect(members, contents, compare)

    monkeypatch.setattr(group_links, "_connect_tiles", counting)
    found = find_near_duplicate_groups(
        create_documents_df(spark, records), tile_bytes=20_000
    )
    expected = list(find_near_duplicates_brute_force(records))
    assert [component for *_, component, kept in expected if not kept] == [0, 1, 2, 3]
    assert_same_rows(found.drop("row_key"), expected)
    assert sum(compared) < 3 * len(texts)


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    text = generate_text(1, 100)
    staying = [
        (1, text),
        (1, generate_text(2, 9)),
        (4, None),
        (5, ""),
        (None, generate_text(3, 9)),
    ]
    docs = create_documents_df(
        spark,
        [
            *staying,
            (1, text),
            (2, text),
            (3, apply_random_edits(text, 0, 1)),
            (None, text),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs), create_documents_df(spark, staying))


def test_one_row_stays_where_near_copies_share_their_id_or_have_none(spark):
    records = [
        (doc_id, apply_random_edits(generate_text(i, 200), seed, 1))
        for i, doc_id in enumerate([1, None])
        for seed in range(4)
    ]
    staying = rows(
        drop_near_duplicates(create_documents_df(spark, records)).select(
            "doc_id", "text"
        )
    )
    assert set(staying) < set(records) and sorted(
        str(doc_id) for doc_id, _ in staying
    ) == ["1", "None"]


def test_an_empty_table_has_no_groups(spark):
    assert rows(find_near_duplicate_groups(create_documents_df(spark, []))) == []


def test_the_query_equals_its_statement(spark):
    folder = get_data_folder("sf0.01")
    assert_same_rows(
        queries.duplicate_groups(spark, folder),
        run_duckdb_query(folder, DUPLICATE_GROUPS_SQL),
    )
