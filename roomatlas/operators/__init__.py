"""Table-level operators: DataFrame in, DataFrame out, no action unless a size check needs one."""
