"""Jobs for the flat catalog: loading, statistics, abstracts and citation metrics."""
