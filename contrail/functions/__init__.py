"""Line formats and column expressions shared by the operators."""
