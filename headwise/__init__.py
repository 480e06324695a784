"""headwise: label large article tables with a chat model, on Spark.

Subpackages:

- ``functions``: column expressions (null tokens, Unicode stripping, reply parsing, prompts).
- ``operators``: DataFrame -> DataFrame steps (schema checks, filters, model call, labels).
- ``sources``: landed CSV files, snapshots, CSV export and the chunked results store.
- ``plans``: whole jobs and reports over articles, call logs and committed results.
- ``streaming``: the same jobs over growing inputs with Structured Streaming.

``python -m headwise list`` shows every job; ``python -m headwise run JOB
--tables FOLDER --out PATH`` runs one (see ``headwise.cli``).
"""

from headwise.task import LabelTask, NEWS_CLICKBAIT, NEWS_CLICKBAIT_ARTICLES

__all__ = ["LabelTask", "NEWS_CLICKBAIT", "NEWS_CLICKBAIT_ARTICLES"]
