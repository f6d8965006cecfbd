"""Connected components, under the name that the text operators use."""

from paddock.operators.components import connected_components

__all__ = ["connected_components"]
