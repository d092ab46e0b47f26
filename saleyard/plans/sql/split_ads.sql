-- uses: model_frame
SELECT id, if(draw % 10 = 0, 'test', 'train') AS subset, (draw % 3)::INTEGER AS fold
FROM (SELECT id, ('0x' || left(md5(id::VARCHAR), 8))::BIGINT AS draw FROM model_frame)
