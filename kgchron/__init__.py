"""kgchron: edit-history analytics for knowledge graphs on Apache Spark.

Revision dumps become tables of JSON patches; from those the library ranks
classes by editing activity, finds edit wars, traces statement life cycles,
rebuilds the graph at earlier points of its history and turns that history
into temporal link-prediction datasets, negatives and evaluations.  Every
operator is a function from DataFrames to a DataFrame.
"""

from kgchron.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
