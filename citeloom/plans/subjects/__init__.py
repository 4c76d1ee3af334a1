"""Jobs for subject names, the subject hierarchy and paper subject tags."""
