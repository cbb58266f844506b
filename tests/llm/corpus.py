"""Small test corpora and reference tokenizers. All texts are synthetic."""

import os
import random
from functools import cache

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from newsloom.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from tests.helpers import frame

SYLLABLES = {
    "aa": "ka lo mi ne su ta vo ri ya hu".split(),
    "bb": "sch ver ung ber ein lich ach tz öl keit".split(),
    "cc": "да не ко ли ми ра ту жи по ше".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "It's what they've said: we'll see, I'd say.  Two  spaces,\tone tab.\r\nDone. ",
    "no\u00a0 break\u2003\nspace\u3000 \u0085 \x1c end\u2028 ",
    "Ünïcödé ΣΊΣΥΦΟΣ İi e\u0301 \u0301 ﬁ 日本語のテキスト 🙂🙂 \U00011db0x \x00 nul",
    "a<|endoftext|>b <|endoftext|> !<|endoftext|><|startoftext|>  <|endoft",
    "1234567890 3.14, 1,000.5 #*$%&|<> ...",
    "x" * 3000,
    "ab " * 700,
]


def generate_text(seed, n_words, lang="aa"):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows():
    """Return (id, text) pairs: edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)]))
    return [
        *rows,
        rows[5],
        (5, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (id, text) pairs."""
    return frame(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's internal column names, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "bucket", "count", "row", "a.b")}
    )


def load_sample_texts(data_root):
    """Load the texts of the smallest sample corpus."""
    return pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()


@cache
def tokenizer(filename):
    """Load a tokenizer file directly with the tokenizers library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(filename, text):
    """Encode the full text with the tokenizers library and return its token ids."""
    return tokenizer(filename).encode(text or "", add_special_tokens=False).ids


@cache
def tiktoken_encoding(filename, pattern=SPLIT_PATTERN):
    """Build a tiktoken encoding from a rank file."""
    return tiktoken.Encoding(
        filename,
        pat_str=pattern,
        mergeable_ranks=parse_ranks(read_vocabulary(filename)),
        special_tokens={},
    )
