"""DataFrame-to-DataFrame operators, generic over columns, used by the layer builds."""
