"""retailflow: a Spark warehouse for a real-time shop.

App logs and database change feeds become warehouse tables (daily active
devices, current-state dimensions, first-order flags, an order-by-line wide
table with the amount paid allocated to the cent) and the reports read from
them.  Every stateful step has a batch form, which defines the answer, and a
Structured Streaming form that is tested against it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
