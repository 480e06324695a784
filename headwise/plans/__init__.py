"""Whole jobs, each a function of (spark, folder of tables) returning a DataFrame.

- ``articles``: cleaning, prompting, labelling runs and run reports over the article table.
- ``calls``: the call log: parsing, outcomes, rates, latency.
- ``monitoring``: reply shapes, late log rows, traffic per model.
- ``commits``: the store of committed results: latest labels, pending and stale work, merges.
- ``files``: landed CSV files: headers, duplicates, records, labelling.
- ``outputs``: snapshot, chunked appends, CSV export.
- ``streams``: the same work over growing inputs.
- ``sql``: reference SQL stating what each job returns, for tests.
"""
