"""pricewatch: measure what buyers save by purchasing through framework agreements.

The package compares prices paid on framework-agreement purchase orders with market
prices (web-shop quotes for goods, regulator list prices for fuel, a public price
feed for bottled gas) and rolls the results up into weekly and monthly savings and
coverage tables. Every operator is a DataFrame-to-DataFrame function; Spark plans
and distributes the work.
"""

__all__ = ["config"]
