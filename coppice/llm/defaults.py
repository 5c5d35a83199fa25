"""Default settings for the queries and the corpus pipeline."""

# Tokenizer filenames, resolved relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
RECORD_TOKENIZER = "word_bpe_49k.json"

END_ID = 1
# Token id of <|endoftext|> in the counting tokenizer, used for EOS and padding when packing.
END_OF_TEXT_ID = 50_256
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# A line that appears in at least this many documents is boilerplate, regardless of its length.
BOILERPLATE_MIN_DOCS = 10
