"""Small documents made up for the tests: missing values, white space, long texts, ties and copies."""

WORDS = "river stone light under market winter garden letter window paper silver bridge morning forest".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, row int, doc string, spans int, kept string"


def prose(seed: int, words: int) -> str:
    """Made-up text without repeated windows of words."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{seed}x{i}" for i in range(words))


def odd_documents(spark):
    texts = [None, "", " \t\n", "word", "Ünïcode « é » 中文字符 😀", "a\n\na\n a", "<|endoftext|> it's <|startoftext|>", "9" * 3000, "ab" * 20_000]
    texts += [prose(i, 80) for i in range(6)] + [prose(1, 80), prose(2, 79), "\n".join([prose(3, 20)] * 3), "$ # | " * 60, prose(9, 4000)]
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None if text is None else len(text)) for i, text in enumerate(texts)]
    rows += [(None, prose(4, 60), "en", "s1", 0), (None, None, None, None, None)]
    # the last columns have names that the jobs use themselves
    return spark.createDataFrame([(*row, 1, 2, "x", 3, None) for row in rows], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
