"""passflow: metro passenger-flow analytics on Spark.

Fare-gate taps are paired into trips and origin-destination (OD) matrices; the
track network gives up to K loopless routes per station pair; demand is split
over those routes with a relative-cost logit model and summed into section,
transfer and station flows at 15, 30 and 60 minutes; the recorded timetable
gives train capacity per section and time slot, and so a crowding degree.

Every operator is a function from DataFrames to DataFrames. Input and output
happen only at the edges (``passflow.sources`` and ``passflow.streaming``);
``passflow.plans`` wires operators into the named queries and batch jobs.
"""

from passflow.params import FlowParams

__all__ = ["FlowParams"]
__version__ = "0.1.0"
