"""Jobs for the organisation list: merge duplicate rows, audit ids and evaluate affiliation matches."""
