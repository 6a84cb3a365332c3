"""Synthetic corpora and reference implementations for the tests."""

import random

import pyarrow as pa
import tokenizers

from availcast.llm.tokenization import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  padded  words \n\n",
    "no break em   space\x1c\x85 end　 ",
    "café CAFÉ Straße ΟΔΟΣ 冬の特集 🙂🙂 \0 nul",
    "it's we'll I'M 'd 3.14 1,000 a_b x-y <|endoftext|> !!\n\n\n  tail",
    "a" * 3001,
    "same line\nsame line\n\n\n same line\nsame line\r\nsame line",
]


def generate_text(n_words, seed):
    """Generate sentences and lines of random words with very few repeated bigrams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ra te su no vi de pa zu bé or in al en".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, **extra_columns):
    """Build a multi-partition documents DataFrame. IDs count from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def reference_token_ids(file_name, texts, end_id=None):
    """Encode each full text with the tokenizers library, appending `end_id` if given."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    suffix = [] if end_id is None else [end_id]
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + suffix
        for text in texts
    ]


def brute_force_link_summary(nodes, is_linked):
    """Compare all pairs to get each node's degree and the smallest node in its component."""
    neighbours = {a: [b for b in nodes if b != a and is_linked(a, b)] for a in nodes}
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in nodes}
