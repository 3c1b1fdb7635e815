import random
from collections import Counter

from loadbay.llm.quality import clean_documents
from tests.llm.support import EDGE_CASE_DOCS, documents, split_words
from tests.support import assert_same_rows

ARTICLE = (
    "The river rose all night, and by morning the lower fields were gone.\n"
    "“Nobody here uses cookies as money,” the mayor said, and went on at such length about dams, "
    "dykes, ditches, pumps, sandbags and the price of gravel that the reporters left one by one to "
    "look at the water for themselves.\n"
    "It fell again on Friday. The rest of this line was cut"
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(8), ["a ", "A\t", "é#\n", "a\r\n", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(10, 150)
    ] + EDGE_CASE_DOCS
    result_df = clean_documents(documents(spark, rows))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()


def test_removes_low_quality_lines_and_rejects_documents_over_removal_limit(spark):
    noise_lines = [
        "News | TV | Art.",
        "» Read more...",
        "We use cookies.",
        "Weather",
        "WIN!! $$$ NOW!!",
    ]
    sentence = "Exactly sixty characters make up this one line of the texts."
    texts = [
        "\n".join([*noise_lines[:2], ARTICLE, "", *noise_lines[2:]]),
        "\n".join([*noise_lines, sentence]),
        f"{sentence}\n{'x' * 40}",
        f"{sentence}\n{'x' * 41}",
        None,
    ]
    result_df = clean_documents(documents(spark, list(enumerate(texts))))
    count_columns = ["n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"]
    assert_same_rows(
        result_df.select("doc_id", "kept", *count_columns, "clean_text"),
        [
            (0, True, 2, 1, 2, ARTICLE),
            (1, False, 2, 1, 2, sentence),
            (2, True, 0, 0, 1, sentence),
            (3, False, 0, 0, 1, sentence),
            (4, False, 0, 0, 0, ""),
        ],
    )
