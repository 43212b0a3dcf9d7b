"""Run a query or a load from the command line.

* ``python -m stockflow <query> <base> [rows]``: show a query's rows.
* ``python -m stockflow initial_load <extracts> <store>``: first load of the CSV
  extracts of all tables into a new table store.
* ``python -m stockflow refresh <extracts> <store> <batch>``: scheduled refresh.

A load that was interrupted goes on where it stopped when started again.
"""

import sys
import tempfile

from .jobs import JOBS
from .plans import pipelines
from .session import build_session, ensure_shared_dir


def main(argv: list[str]) -> int:
    arguments = {"initial_load": 3, "refresh": 4}
    if not argv or len(argv) < arguments.get(argv[0], 2) or argv[0] not in {*JOBS, *arguments}:
        print(__doc__ + "\nqueries: " + ", ".join(sorted(JOBS)))
        return 2
    spark = build_session()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine run may stage in a local folder; a cluster must
        # name a shared folder in spark.checkpoint.dir.
        ensure_shared_dir(spark, tempfile.mkdtemp(prefix="stockflow-"))
    if argv[0] in arguments:
        store = pipelines.open_store(spark, argv[2])
        if argv[0] == "initial_load":
            pipelines.initial_load(spark, argv[1], None, store).show()
        else:
            pipelines.refresh(spark, argv[1], store, argv[3]).show()
        return 0
    rows = int(argv[2]) if len(argv) > 2 else 20
    JOBS[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
