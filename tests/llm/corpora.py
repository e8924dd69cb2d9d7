"""Small test corpora and brute-force helpers. All texts, including edge cases, are synthetic."""

import random

SYLLABLES = "ka lo mi ren tu sha vé ño ße qui 日 本 😀".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "ONE two",
    "It's  DONE, isn't it?!\r\n\tÉTÉ ΣΟΦΟΣ İi é  ́x 12,345.6",
    "a  b  \n c　 d\u0085 e\x1c f \x00 g​ h  ",
    "<|endoftext|> inside<|endoftext|>. <|startoftext|>",
    "👩‍👩‍👧 ❤️ 日本語のテキスト。",
    "x" * 3000,
    "1234 ... !!!",
]


def generate_text(seed, num_words):
    """Generate random words, some capitalized or followed by punctuation."""
    rng = random.Random(seed)

    def generate_word():
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice([word] * 5 + [word.capitalize(), f"{word},", f"{word}."])

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(text, num_edits, rng, alphabet="abé😀"):
    """Apply up to `num_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        replacement = rng.choice(["", *alphabet])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


def documents(spark, rows, *conflicting_columns):
    """Build a (doc_id, text) DataFrame with extra columns that collide with an operator's own."""
    extra_ddl = "".join(f", `{name}` string" for name in conflicting_columns)
    padded_rows = [(*row, *["extra"] * len(conflicting_columns)) for row in rows]
    return spark.createDataFrame(
        padded_rows, f"doc_id bigint, text string{extra_ddl}"
    ).coalesce(3)


def add_invalid_key_rows(rows):
    """Append rows that a keyed operator must ignore.

    Adds a null ID, an exact duplicate, and duplicate IDs with truncated and null text.
    """
    doc_id, text = next(row for row in rows if row[1])
    return [*rows, (None, text), (doc_id, text), (doc_id, text[:-1]), (doc_id, None)]


def find_connected_components(nodes, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
