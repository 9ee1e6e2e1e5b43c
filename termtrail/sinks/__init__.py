"""Writers that publish output directories atomically."""
