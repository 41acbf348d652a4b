"""Layer builds: Bronze, Silver and Gold as compositions of the operators."""
