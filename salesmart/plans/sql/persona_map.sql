SELECT cluster_id, segment FROM personas
