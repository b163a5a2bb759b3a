"""Small synthetic corpora for the tests."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row line place size count digest score fingerprint root removed origin block bucket "
    "content token_ids n_near point vector page tie _range a.b c`d"
).split()


def prose(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ko",
        "ri",
        "ten",
        "mü",
        "sa",
        "lo",
        "que",
        "é",
        "din",
        "fu",
        "gra",
    ]
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_documents():
    """Return rows covering nulls, blanks, long text, special characters and duplicate ids and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, prose(903, 60_000)),
        (904, "Café 中文 😀\x00    <|endoftext|> it's #2 \r\n\n  end  "),
        (905, "one"),
        (None, prose(906, 40)),
        (None, None),
        (907, prose(907, 40)),
        (907, prose(908, 40)),
        (909, prose(909, 40)),
        (909, prose(909, 40)),
        (-5, prose(910, 40)),
        (2**62, prose(911, 40)),
    ]


def create_df_with_conflicting_columns(spark, schema, rows):
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_schema = "".join(
        f", `{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return create_df(
        spark,
        schema + extra_schema,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    ).repartition(3)


def sort_rows(rows):
    """Sort Python rows in the same order as `tests.support.collect_sorted_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(n_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]


def min_ids_by_component(ids, components):
    """Return the smallest non-null id in each row's component."""
    non_null_pairs = [
        (component, id_) for component, id_ in zip(components, ids) if id_ is not None
    ]
    return list(map(dict(sorted(non_null_pairs, reverse=True)).get, components))
