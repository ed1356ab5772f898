"""Run a corpus job: ``python -m shelfcast.llm JOB --input FOLDER --output FOLDER``."""

from shelfcast.cli import main
from shelfcast.llm import jobs
from shelfcast.llm.url_filter import ALLOW, BLOCK

OPTIONS = {
    "rules": {
        "help": "text file or folder of URL rules, such as 'block example.com/ads/'"
    },
    "default_verdict": {
        "choices": [ALLOW, BLOCK],
        "help": "verdict for the pages that no URL rule fits",
    },
    "codebooks": {
        "help": "location of saved codebooks, to use instead of training new ones"
    },
    "tokenizer_file": {"help": "vocabulary to pack with"},
    "n_shards": {"type": int, "help": "number of shards"},
    "max_record_bytes": {"type": int, "help": "largest WARC record that is read"},
}

if __name__ == "__main__":
    main(modules=[jobs], offered=OPTIONS)
